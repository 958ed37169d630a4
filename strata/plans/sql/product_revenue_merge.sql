SELECT product_id, product_name, category,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS total_revenue,
  coalesce(sum(quantity::DECIMAL(38, 10))::DOUBLE, 0) AS total_units_sold
FROM completed_fact
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, product_name, category
ORDER BY total_revenue DESC, product_id, product_name, category
