SELECT order_id, customer_id, product_id, quantity, unit_price, order_ts, status, channel, line_no,
  source_file AS _source_file, batch_date AS _batch_date, '2026-01-01T00:00:00+00:00' AS _ingested_at
FROM orders_read
