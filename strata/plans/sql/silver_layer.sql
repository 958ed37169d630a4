-- The Silver layer over the raw drop tables, in DuckDB SQL.
-- {null_tokens} is the quoted list of missing-value tokens, {whitespace} an
-- expression holding every Unicode whitespace character; both are filled in
-- by strata.plans.reference_sql.
orders_read AS (
  SELECT
    CASE WHEN order_id IN ({null_tokens}) THEN NULL ELSE order_id END AS order_id,
    CASE WHEN customer_id IN ({null_tokens}) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN product_id IN ({null_tokens}) THEN NULL ELSE product_id END AS product_id,
    CASE WHEN quantity IN ({null_tokens}) THEN NULL ELSE quantity END AS quantity,
    CASE WHEN unit_price IN ({null_tokens}) THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN order_ts IN ({null_tokens}) THEN NULL ELSE order_ts END AS order_ts,
    CASE WHEN status IN ({null_tokens}) THEN NULL ELSE status END AS status,
    CASE WHEN channel IN ({null_tokens}) THEN NULL ELSE channel END AS channel,
    batch_date, source_file, line_no
  FROM order_drops
),
orders_filtered AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(quantity, '[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*')
              AND isfinite(TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
         THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS quantity)
  FROM orders_read
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
orders_kept AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS ts_parsed
  FROM orders_filtered
  WHERE quantity >= 1
),
failed_batches AS (
  SELECT DISTINCT batch_date FROM orders_kept WHERE order_ts IS NOT NULL AND ts_parsed IS NULL
),
successful_batches AS (
  SELECT DISTINCT batch_date FROM order_drops WHERE batch_date NOT IN (SELECT batch_date FROM failed_batches)
),
orders_ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY batch_date, order_id ORDER BY source_file, line_no,
      customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
      order_ts NULLS FIRST, status NULLS FIRST, channel NULLS FIRST) AS rn
  FROM orders_kept k
  WHERE batch_date NOT IN (SELECT batch_date FROM failed_batches)
),
clean_orders AS (
  SELECT batch_date, order_id, customer_id, product_id, quantity,
    CASE WHEN regexp_full_match(unit_price, '[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*')
              AND isfinite(TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
         THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS unit_price,
    ts_parsed AS order_ts,
    CASE WHEN status IN ('COMPLETED', 'CANCELLED') THEN status ELSE 'UNKNOWN' END AS status,
    channel,
    strftime(ts_parsed, '%Y-%m-%d') AS order_date
  FROM orders_ranked WHERE rn = 1
),
clean_orders_totals AS (
  SELECT *, quantity * unit_price AS line_total FROM clean_orders
),
customers_read AS (
  SELECT
    CASE WHEN customer_id IN ({null_tokens}) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN customer_name IN ({null_tokens}) THEN NULL ELSE customer_name END AS customer_name,
    CASE WHEN email IN ({null_tokens}) THEN NULL ELSE email END AS email,
    CASE WHEN city IN ({null_tokens}) THEN NULL ELSE city END AS city,
    CASE WHEN signup_date IN ({null_tokens}) THEN NULL ELSE signup_date END AS signup_date,
    batch_date, source_file, line_no
  FROM customer_drops
),
customers_ranked AS (
  SELECT batch_date, customer_id, customer_name,
    trim(lower(email), {whitespace}) AS email,
    trim(coalesce(city, 'UNKNOWN'), {whitespace}) AS city,
    signup_date,
    row_number() OVER (PARTITION BY batch_date, customer_id ORDER BY source_file, line_no,
      customer_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, signup_date NULLS FIRST) AS rn
  FROM customers_read
),
clean_customers AS (
  SELECT batch_date, customer_id, customer_name, email, city, signup_date FROM customers_ranked WHERE rn = 1
),
products_read AS (
  SELECT
    CASE WHEN product_id IN ({null_tokens}) THEN NULL ELSE product_id END AS product_id,
    CASE WHEN product_name IN ({null_tokens}) THEN NULL ELSE product_name END AS product_name,
    CASE WHEN category IN ({null_tokens}) THEN NULL ELSE category END AS category,
    CASE WHEN unit_price IN ({null_tokens}) THEN NULL ELSE unit_price END AS unit_price,
    batch_date, source_file, line_no
  FROM product_drops
),
products_ranked AS (
  SELECT batch_date, product_id, trim(product_name, {whitespace}) AS product_name, category,
    CASE WHEN regexp_full_match(unit_price, '[ \t\n\r\f\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*')
              AND isfinite(TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
         THEN TRY_CAST(trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS unit_price,
    row_number() OVER (PARTITION BY batch_date, product_id ORDER BY source_file, line_no,
      product_name NULLS FIRST, category NULLS FIRST, unit_price NULLS FIRST) AS rn
  FROM products_read
),
clean_products AS (
  SELECT batch_date, product_id, product_name, category, unit_price FROM products_ranked WHERE rn = 1
),
fact_orders AS (
  SELECT o.batch_date, o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.order_ts, o.status,
    o.channel, o.order_date, o.line_total, c.customer_name, c.city, p.product_name, p.category
  FROM clean_orders_totals o
  LEFT JOIN clean_customers c ON o.batch_date = c.batch_date AND o.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN clean_products p ON o.batch_date = p.batch_date AND o.product_id IS NOT DISTINCT FROM p.product_id
),
completed_fact AS (
  SELECT * FROM fact_orders WHERE status = 'COMPLETED'
),
gate_verdicts AS (
  SELECT batch_date, CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_checks,
    count(*) FILTER (WHERE NOT passed) = 0 AS passed
  FROM (
    SELECT batch_date, count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL) = 0 AS passed
    FROM fact_orders GROUP BY batch_date
    UNION ALL
    SELECT batch_date, count(*) = count(DISTINCT coalesce(order_id, chr(0))) FROM fact_orders GROUP BY batch_date
    UNION ALL
    SELECT batch_date, count(*) FILTER (WHERE quantity <= 0) = 0 FROM fact_orders GROUP BY batch_date
    UNION ALL
    SELECT batch_date, count(*) = count(DISTINCT coalesce(customer_id, chr(0))) FROM clean_customers
    WHERE batch_date IN (SELECT batch_date FROM successful_batches) GROUP BY batch_date
    UNION ALL
    SELECT batch_date, TRUE FROM successful_batches
  ) GROUP BY batch_date
),
mart_sizes AS (
  SELECT 'daily_sales_summary' AS mart_name, count(*) AS rows FROM (
    SELECT DISTINCT order_date, category FROM completed_fact WHERE order_date IS NOT NULL AND category IS NOT NULL)
  UNION ALL
  SELECT 'customer_lifetime_value', count(*) FROM (
    SELECT DISTINCT customer_id, customer_name, city FROM completed_fact
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND city IS NOT NULL)
  UNION ALL
  SELECT 'top_products', count(*) FROM (
    SELECT DISTINCT product_id, product_name, category FROM completed_fact
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL)
),
last_passing AS (
  SELECT max(batch_date) AS through_batch FROM gate_verdicts WHERE passed
),
gated_fact AS (
  SELECT * FROM completed_fact WHERE batch_date <= (SELECT through_batch FROM last_passing)
),
gated_mart_sizes AS (
  SELECT 'daily_sales_summary' AS mart_name, count(*) AS rows FROM (
    SELECT DISTINCT order_date, category FROM gated_fact WHERE order_date IS NOT NULL AND category IS NOT NULL)
  UNION ALL
  SELECT 'customer_lifetime_value', count(*) FROM (
    SELECT DISTINCT customer_id, customer_name, city FROM gated_fact
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND city IS NOT NULL)
  UNION ALL
  SELECT 'top_products', count(*) FROM (
    SELECT DISTINCT product_id, product_name, category FROM gated_fact
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL)
),
returns_ranked AS (
  SELECT *, try_strptime(returned_at, '%d/%m/%Y %H:%M') AS returned_ts,
    row_number() OVER (PARTITION BY batch_date, return_id ORDER BY source_file, line_no,
      order_id NULLS FIRST, quantity NULLS FIRST, refund_amount NULLS FIRST, returned_at NULLS FIRST,
      reason NULLS FIRST, carrier NULLS FIRST) AS place,
    bool_or(returned_at IS NOT NULL AND try_strptime(returned_at, '%d/%m/%Y %H:%M') IS NULL)
      OVER (PARTITION BY batch_date) AS failed
  FROM (
  SELECT batch_date, source_file, line_no,
    CASE WHEN return_id IN ({null_tokens}) THEN NULL ELSE return_id END AS return_id,
    CASE WHEN order_id IN ({null_tokens}) THEN NULL ELSE order_id END AS order_id,
    CASE WHEN quantity IN ({null_tokens}) THEN NULL ELSE quantity END AS quantity,
    CASE WHEN refund_amount IN ({null_tokens}) THEN NULL ELSE refund_amount END AS refund_amount,
    CASE WHEN returned_at IN ({null_tokens}) THEN NULL ELSE returned_at END AS returned_at,
    CASE WHEN reason IN ({null_tokens}) THEN NULL ELSE reason END AS reason,
    CASE WHEN carrier IN ({null_tokens}) THEN NULL ELSE carrier END AS carrier
  FROM return_drops
  )
  WHERE return_id IS NOT NULL AND order_id IS NOT NULL
),
clean_returns AS (
  SELECT * FROM returns_ranked WHERE place = 1 AND NOT failed
)
