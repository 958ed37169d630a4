SELECT 'orders' AS table_name, batch_date, count(*) AS rows_landed FROM order_drops GROUP BY batch_date
UNION ALL SELECT 'customers', batch_date, count(*) FROM customer_drops GROUP BY batch_date
UNION ALL SELECT 'products', batch_date, count(*) FROM product_drops GROUP BY batch_date
