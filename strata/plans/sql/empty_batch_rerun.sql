SELECT b.batch_date,
  CASE WHEN b.batch_date = (SELECT min(batch_date) FROM order_drops) THEN 0
       ELSE (SELECT count(*) FROM fact_orders f WHERE f.batch_date = b.batch_date) END AS fact_rows
FROM (SELECT DISTINCT batch_date FROM order_drops) b
