, buyers AS (
  SELECT DISTINCT order_date, category, customer_id FROM completed_fact
  WHERE order_date IS NOT NULL AND category IS NOT NULL
)
SELECT d.order_date, d.category,
  count(DISTINCT b.customer_id) FILTER (b.order_date = d.order_date) AS customers_1d,
  count(DISTINCT b.customer_id) FILTER (b.order_date::DATE > d.order_date::DATE - 7) AS customers_7d,
  count(DISTINCT b.customer_id) AS customers_28d
FROM (SELECT DISTINCT order_date, category FROM buyers) d
JOIN buyers b ON b.category = d.category AND b.order_date::DATE BETWEEN d.order_date::DATE - 27 AND d.order_date::DATE
GROUP BY d.order_date, d.category
