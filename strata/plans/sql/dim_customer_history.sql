SELECT customer_id, customer_name, city, batch_date AS valid_from,
  lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS valid_to
FROM (
  SELECT *, row_number() OVER w AS n, lag(customer_name) OVER w AS last_name, lag(city) OVER w AS last_city
  FROM clean_customers
  WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)
)
WHERE n = 1 OR customer_name IS DISTINCT FROM last_name OR city IS DISTINCT FROM last_city
