SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both,
  any_value(na.n) AS customers_a, any_value(nb.n) AS customers_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT customer_id) FROM completed_fact WHERE product_id IS NOT NULL)
    / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM (SELECT DISTINCT customer_id, product_id FROM completed_fact) a
JOIN (SELECT DISTINCT customer_id, product_id FROM completed_fact) b
  ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT customer_id) AS n FROM completed_fact GROUP BY product_id) na
  ON na.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT customer_id) AS n FROM completed_fact GROUP BY product_id) nb
  ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
