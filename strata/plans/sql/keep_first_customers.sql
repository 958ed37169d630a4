SELECT batch_date, customer_id, customer_name, email, city, signup_date, source_file, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, customer_id ORDER BY source_file, line_no,
    customer_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, signup_date NULLS FIRST) AS rn
  FROM customer_drops
) WHERE rn = 1
