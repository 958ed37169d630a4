SELECT 'order_drops' AS table_name, batch_date, count(*) AS records,
  count(*) - count(DISTINCT coalesce(order_id, chr(0))) AS surplus,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_drops d WHERE d.batch_date = o.batch_date)) AS exact_repeats
FROM order_drops o GROUP BY batch_date
UNION ALL
SELECT 'customer_drops', batch_date, count(*), count(*) - count(DISTINCT coalesce(customer_id, chr(0))),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_drops d WHERE d.batch_date = c.batch_date))
FROM customer_drops c GROUP BY batch_date
UNION ALL
SELECT 'product_drops', batch_date, count(*), count(*) - count(DISTINCT coalesce(product_id, chr(0))),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_drops d WHERE d.batch_date = p.batch_date))
FROM product_drops p GROUP BY batch_date
