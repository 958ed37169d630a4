SELECT * FROM fact_orders WHERE batch_date = (SELECT max(batch_date) FROM order_drops)
