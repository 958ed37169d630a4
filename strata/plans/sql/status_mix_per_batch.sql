SELECT batch_date, status, count(*) AS lines,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS revenue
FROM fact_orders GROUP BY batch_date, status
