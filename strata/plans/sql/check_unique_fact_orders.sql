SELECT batch_date, count(*) - count(DISTINCT coalesce(order_id, chr(0) || 'null')) AS duplicates,
  count(*) = count(DISTINCT coalesce(order_id, chr(0) || 'null')) AS passed
FROM fact_orders GROUP BY batch_date
