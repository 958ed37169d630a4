SELECT d.batch_date,
  d.batch_date NOT IN (SELECT batch_date FROM failed_batches) AS silver_ok,
  CASE WHEN d.batch_date IN (SELECT batch_date FROM failed_batches) THEN NULL
       ELSE coalesce((SELECT passed FROM gate_verdicts v WHERE v.batch_date = d.batch_date), true) END AS gate_passed,
  d.batch_date NOT IN (SELECT batch_date FROM failed_batches)
    AND coalesce((SELECT passed FROM gate_verdicts v WHERE v.batch_date = d.batch_date), true) AS gold_refreshed,
  (SELECT count(*) FROM fact_orders f WHERE f.batch_date = d.batch_date) AS fact_rows
FROM (SELECT max(batch_date) AS batch_date FROM order_drops) d
