SELECT batch_date, source_file, line_no, order_id, customer_id, product_id, quantity, unit_price, order_ts, status,
  channel, reason
FROM (
  SELECT d.*,
    CASE WHEN t_order_id IS NULL OR t_customer_id IS NULL THEN 'missing_key'
         WHEN t_quantity IS NULL OR t_quantity < 1 THEN 'bad_quantity'
         WHEN row_number() OVER (
           PARTITION BY batch_date, t_order_id,
             (t_order_id IS NULL OR t_customer_id IS NULL OR coalesce(t_quantity < 1, true))
           ORDER BY source_file, line_no, order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
             quantity NULLS FIRST, unit_price NULLS FIRST, order_ts NULLS FIRST, status NULLS FIRST,
             channel NULLS FIRST) > 1 THEN 'duplicate' END AS reason
  FROM (
    SELECT o.*,
      CASE WHEN o.order_id IN ({null_tokens}) THEN NULL ELSE o.order_id END AS t_order_id,
      CASE WHEN o.customer_id IN ({null_tokens}) THEN NULL ELSE o.customer_id END AS t_customer_id,
      CASE WHEN o.quantity IN ({null_tokens}) THEN NULL
           WHEN regexp_full_match(o.quantity, '[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*')
                AND isfinite(TRY_CAST(trim(o.quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
           THEN TRY_CAST(trim(o.quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS t_quantity
    FROM order_drops o
  ) d
) WHERE reason IS NOT NULL
