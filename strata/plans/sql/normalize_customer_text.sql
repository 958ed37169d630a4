SELECT batch_date, source_file, line_no, customer_id,
  trim(lower(email), {whitespace}) AS email_clean,
  trim(coalesce(city, 'UNKNOWN'), {whitespace}) AS city_clean
FROM customers_read
