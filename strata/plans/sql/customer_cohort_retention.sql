, dated AS (
  SELECT *, year(order_date::DATE) * 12 + month(order_date::DATE) AS m
  FROM completed_fact WHERE order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(m) AS first_m, left(min(order_date), 7) AS cohort_month FROM dated GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, (m - first_m)::INT AS months_since, any_value(cohort_size) AS cohort_size,
  count(DISTINCT dated.customer_id) AS active_customers,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS revenue
FROM dated JOIN cohorts ON dated.customer_id = cohorts.customer_id JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m - first_m
