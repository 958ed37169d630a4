SELECT 'order_drops' AS table_name, batch_date, f.column_name, count(*) AS records, count(*) - count(f.value) AS nulls
FROM (SELECT batch_date, unnest([{{'column_name': 'order_id', 'value': order_id}}, {{'column_name': 'customer_id', 'value': customer_id}}, {{'column_name': 'product_id', 'value': product_id}}, {{'column_name': 'quantity', 'value': quantity}}, {{'column_name': 'unit_price', 'value': unit_price}}, {{'column_name': 'order_ts', 'value': order_ts}}, {{'column_name': 'status', 'value': status}}, {{'column_name': 'channel', 'value': channel}}]) AS f FROM orders_read)
GROUP BY batch_date, f.column_name
UNION ALL
SELECT 'customer_drops' AS table_name, batch_date, f.column_name, count(*) AS records, count(*) - count(f.value) AS nulls
FROM (SELECT batch_date, unnest([{{'column_name': 'customer_id', 'value': customer_id}}, {{'column_name': 'customer_name', 'value': customer_name}}, {{'column_name': 'email', 'value': email}}, {{'column_name': 'city', 'value': city}}, {{'column_name': 'signup_date', 'value': signup_date}}]) AS f FROM customers_read)
GROUP BY batch_date, f.column_name
UNION ALL
SELECT 'product_drops' AS table_name, batch_date, f.column_name, count(*) AS records, count(*) - count(f.value) AS nulls
FROM (SELECT batch_date, unnest([{{'column_name': 'product_id', 'value': product_id}}, {{'column_name': 'product_name', 'value': product_name}}, {{'column_name': 'category', 'value': category}}, {{'column_name': 'unit_price', 'value': unit_price}}]) AS f FROM products_read)
GROUP BY batch_date, f.column_name
