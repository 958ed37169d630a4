SELECT batch_date, CAST(date_diff('day', CAST(order_date AS DATE), CAST(batch_date AS DATE)) AS INTEGER) AS days_late,
  count(*) AS lines,
  coalesce(round(sum(line_total::DECIMAL(38, 10)) FILTER (WHERE status = 'COMPLETED'), 4)::DOUBLE, 0) AS completed_revenue
FROM clean_orders_totals GROUP BY ALL
