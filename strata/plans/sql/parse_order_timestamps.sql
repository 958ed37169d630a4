SELECT batch_date, source_file, line_no, order_id, ts AS order_ts_parsed, strftime(ts, '%Y-%m-%d') AS order_date
FROM (
  SELECT *, CASE WHEN regexp_full_match(order_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM orders_read
) WHERE order_ts IS NULL OR ts IS NOT NULL
