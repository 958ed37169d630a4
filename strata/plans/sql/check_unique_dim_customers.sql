SELECT batch_date, count(*) - count(DISTINCT coalesce(customer_id, chr(0) || 'null')) AS duplicates,
  count(*) = count(DISTINCT coalesce(customer_id, chr(0) || 'null')) AS passed
FROM clean_customers WHERE batch_date IN (SELECT batch_date FROM fact_orders) GROUP BY batch_date
