SELECT customer_id, customer_name, email, city, signup_date, line_no,
  source_file AS _source_file, batch_date AS _batch_date, '2026-01-01T00:00:00+00:00' AS _ingested_at
FROM customers_read
