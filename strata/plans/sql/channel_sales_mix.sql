SELECT order_date, channel, count(*) AS lines,
  coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS revenue
FROM completed_fact
WHERE order_date IS NOT NULL AND channel IS NOT NULL
  AND batch_date >= (SELECT min(batch_date) FROM orders_read WHERE channel IS NOT NULL)
GROUP BY order_date, channel
