SELECT * FROM orders_read WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
