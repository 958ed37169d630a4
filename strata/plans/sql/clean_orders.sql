SELECT batch_date, order_id, customer_id, product_id, quantity, unit_price, order_ts, status, channel, order_date,
  line_total
FROM clean_orders_totals
