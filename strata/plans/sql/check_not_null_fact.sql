SELECT batch_date,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 'order_id'
       WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 'customer_id'
       WHEN count(*) FILTER (WHERE product_id IS NULL) > 0 THEN 'product_id' END AS first_failing,
  count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL) = 0 AS passed
FROM fact_orders GROUP BY batch_date
