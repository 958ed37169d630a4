-- Each order takes the last period that began by its day, or else the customer's first.
, periods AS (
  SELECT customer_id, customer_name, city, batch_date AS valid_from,
    lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS valid_to
  FROM (
    SELECT *, row_number() OVER w AS n, lag(customer_name) OVER w AS last_name, lag(city) OVER w AS last_city
    FROM clean_customers
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)
  )
  WHERE n = 1 OR customer_name IS DISTINCT FROM last_name OR city IS DISTINCT FROM last_city
), homes AS (
  SELECT f.*, CASE WHEN max(p.valid_from) FILTER (p.valid_from <= f.order_date) IS NULL THEN min(p.valid_from)
    ELSE max(p.valid_from) FILTER (p.valid_from <= f.order_date) END AS home_from
  FROM completed_fact f JOIN periods p ON p.customer_id = f.customer_id
  WHERE f.order_date IS NOT NULL
  GROUP BY ALL
)
SELECT left(order_date, 7) AS order_month, p.city,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS revenue,
  count(DISTINCT order_id) AS orders, count(DISTINCT h.customer_id) AS customers
FROM homes h JOIN periods p ON p.customer_id = h.customer_id AND p.valid_from = h.home_from
GROUP BY order_month, p.city
