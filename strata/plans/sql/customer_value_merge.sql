SELECT customer_id, customer_name, city,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS lifetime_revenue,
  count(DISTINCT order_id) AS total_orders,
  min(order_date) AS first_order_date,
  max(order_date) AS last_order_date
FROM completed_fact
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND city IS NOT NULL
GROUP BY customer_id, customer_name, city
ORDER BY lifetime_revenue DESC, customer_id, customer_name, city
