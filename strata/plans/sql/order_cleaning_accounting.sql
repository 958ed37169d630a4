SELECT r.batch_date, r.rows_in, r.dropped_keys, coalesce(q.dropped_quantity, 0) AS dropped_quantity,
  coalesce(q.dups, 0) AS dropped_duplicates,
  r.rows_in - r.dropped_keys - coalesce(q.dropped_quantity, 0) - coalesce(q.dups, 0) AS rows_kept
FROM (
  SELECT batch_date, count(*) AS rows_in,
    count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS dropped_keys
  FROM orders_read GROUP BY batch_date
) r LEFT JOIN (
  SELECT batch_date, count(*) FILTER (WHERE coalesce(quantity < 1, true)) AS dropped_quantity,
    count(*) FILTER (WHERE quantity >= 1) - count(DISTINCT order_id) FILTER (WHERE quantity >= 1) AS dups
  FROM orders_filtered GROUP BY batch_date
) q ON r.batch_date = q.batch_date
