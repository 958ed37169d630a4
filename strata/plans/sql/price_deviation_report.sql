SELECT f.batch_date, f.product_id, count(*) AS lines,
  count(*) FILTER (WHERE f.unit_price / p.unit_price < 0.995) AS discounted,
  count(*) FILTER (WHERE f.unit_price / p.unit_price > 1.005) AS above_list,
  min(f.unit_price / p.unit_price) AS min_ratio, max(f.unit_price / p.unit_price) AS max_ratio
FROM fact_orders f JOIN clean_products p
  ON f.batch_date = p.batch_date AND f.product_id IS NOT DISTINCT FROM p.product_id
WHERE f.unit_price IS NOT NULL AND p.unit_price IS NOT NULL
GROUP BY f.batch_date, f.product_id
