SELECT order_id, customer_id, product_id, quantity, unit_price, order_ts, status, channel, batch_date, source_file,
  line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, order_id ORDER BY source_file, line_no,
    customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
    order_ts NULLS FIRST, status NULLS FIRST, channel NULLS FIRST) AS rn
  FROM order_drops
) WHERE rn = 1
