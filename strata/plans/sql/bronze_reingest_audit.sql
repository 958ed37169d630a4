SELECT r.table_name, r.batch_date, CASE WHEN i.at IS NULL THEN 0 ELSE r.n END AS bronze_rows,
  i.at AS ingested_at, d.at AS newest_drop, CASE WHEN d.at > i.at THEN r.n ELSE 0 END AS stale_rows
FROM (
  SELECT 'orders' AS table_name, batch_date, count(*) AS n FROM order_drops GROUP BY batch_date
  UNION ALL SELECT 'customers', batch_date, count(*) FROM customer_drops GROUP BY batch_date
  UNION ALL SELECT 'products', batch_date, count(*) FROM product_drops GROUP BY batch_date
  UNION ALL SELECT 'returns', batch_date, count(*) FROM return_drops GROUP BY batch_date
) r
LEFT JOIN (SELECT table_name, batch_date, max(logged_at) AS at FROM landing_log
  WHERE event = 'ingested' GROUP BY ALL) i USING (table_name, batch_date)
LEFT JOIN (SELECT table_name, batch_date, max(logged_at) AS at FROM landing_log
  WHERE event = 'delivered' GROUP BY ALL) d USING (table_name, batch_date)
