SELECT r.order_id, r.customer_id, r.product_id, r.unit_price, r.order_ts, r.status, r.channel, q.quantity,
  r.batch_date, r.source_file, r.line_no
FROM orders_read r, LATERAL (
  SELECT CASE WHEN regexp_full_match(r.quantity, '[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*')
              AND isfinite(TRY_CAST(trim(r.quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
         THEN TRY_CAST(trim(r.quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS quantity
) q
WHERE q.quantity >= 1
