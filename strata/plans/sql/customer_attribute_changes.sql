SELECT customer_id,
  count(DISTINCT (coalesce(customer_name, chr(0)), coalesce(city, chr(0)))) AS variants,
  min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT (coalesce(customer_name, chr(0)), coalesce(city, chr(0)))) >= 2
