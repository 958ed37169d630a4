SELECT batch_date, product_id, product_name, category, unit_price, source_file, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, product_id ORDER BY source_file, line_no,
    product_name NULLS FIRST, category NULLS FIRST, unit_price NULLS FIRST) AS rn
  FROM product_drops
) WHERE rn = 1
