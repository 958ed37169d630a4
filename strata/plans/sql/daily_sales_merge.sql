SELECT order_date, category,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS total_revenue,
  count(DISTINCT order_id) AS total_orders,
  coalesce(sum(quantity::DECIMAL(38, 10))::DOUBLE, 0) AS total_units
FROM completed_fact
WHERE order_date IS NOT NULL AND category IS NOT NULL
GROUP BY order_date, category
ORDER BY order_date, category
