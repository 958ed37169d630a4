SELECT batch_date, source_file, line_no, product_id, trim(product_name, {whitespace}) AS name_clean
FROM products_read
