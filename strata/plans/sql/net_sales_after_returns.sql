SELECT order_date, category, coalesce(round(sum(line_total::DECIMAL(38, 10)), 4)::DOUBLE, 0) AS gross_revenue,
  coalesce(round(sum(refund), 4)::DOUBLE, 0) AS refunds,
  (coalesce(round(sum(line_total::DECIMAL(38, 10)), 4), 0) - coalesce(round(sum(refund), 4), 0))::DOUBLE AS net_revenue,
  count(returned) AS returned_orders
FROM (SELECT * FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1) o
LEFT JOIN (
  SELECT order_id, sum(try_cast(refund_amount AS DECIMAL(38, 10))) AS refund, true AS returned
  FROM (
    SELECT * FROM clean_returns
    QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY batch_date) = 1
  )
  GROUP BY order_id
) r USING (order_id)
WHERE status = 'COMPLETED' AND order_date IS NOT NULL AND category IS NOT NULL
GROUP BY order_date, category
