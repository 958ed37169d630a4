SELECT batch_date, missing, count(*) AS rows,
  coalesce(round(sum(line_total::DECIMAL(38, 10)) FILTER (WHERE status = 'COMPLETED'), 4)::DOUBLE, 0) AS completed_revenue
FROM (
  SELECT o.batch_date, 'customer' AS missing, o.line_total, o.status FROM clean_orders_totals o
  WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.batch_date = o.batch_date
                    AND c.customer_id IS NOT DISTINCT FROM o.customer_id)
  UNION ALL
  SELECT o.batch_date, 'product', o.line_total, o.status FROM clean_orders_totals o
  WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.batch_date = o.batch_date
                    AND p.product_id IS NOT DISTINCT FROM o.product_id)
) GROUP BY batch_date, missing
