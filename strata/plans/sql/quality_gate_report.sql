SELECT *, violations = 0 AS passed FROM (
  SELECT b.batch_date, 'fact_orders' AS table_name, 'not_null' AS check_name,
    'order_id,customer_id,product_id' AS column_name,
    (SELECT count(*) FROM fact_orders f WHERE f.batch_date = b.batch_date
      AND (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL)) AS violations
  FROM successful_batches b
  UNION ALL
  SELECT b.batch_date, 'fact_orders', 'unique', 'order_id',
    (SELECT count(*) - count(DISTINCT coalesce(order_id, chr(0))) FROM fact_orders f WHERE f.batch_date = b.batch_date)
  FROM successful_batches b
  UNION ALL
  SELECT b.batch_date, 'fact_orders', 'positive', 'quantity',
    (SELECT count(*) FROM fact_orders f WHERE f.batch_date = b.batch_date AND quantity <= 0)
  FROM successful_batches b
  UNION ALL
  SELECT b.batch_date, 'dim_customers', 'unique', 'customer_id',
    coalesce((SELECT count(*) - count(DISTINCT coalesce(c.customer_id, chr(0))) FROM clean_customers c
              WHERE c.batch_date = b.batch_date), 0)
  FROM successful_batches b
)
