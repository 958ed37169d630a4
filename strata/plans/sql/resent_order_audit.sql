SELECT order_id, count(DISTINCT batch_date) AS batches, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
  count(*) FILTER (WHERE status = 'COMPLETED') AS completed_lines,
  coalesce(round(sum(line_total::DECIMAL(38, 10)) FILTER (WHERE status = 'COMPLETED'), 4)::DOUBLE, 0) AS completed_revenue
FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT batch_date) >= 2
