SELECT batch_date, source_file, line_no, order_id, status,
  CASE WHEN status IN ('COMPLETED', 'CANCELLED') THEN status ELSE 'UNKNOWN' END AS status_clean
FROM orders_read
