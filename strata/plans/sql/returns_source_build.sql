SELECT batch_date, return_id, order_id, quantity, refund_amount, returned_ts AS returned_at, reason, carrier, source_file, line_no
FROM clean_returns
