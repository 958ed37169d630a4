SELECT batch_date, count(*) FILTER (WHERE quantity <= 0) AS non_positive,
  count(*) FILTER (WHERE quantity <= 0) = 0 AS passed
FROM fact_orders GROUP BY batch_date
