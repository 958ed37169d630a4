SELECT batch_date, order_id, quantity, unit_price, line_total FROM clean_orders_totals
