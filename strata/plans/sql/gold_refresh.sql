SELECT mart_name, rows FROM mart_sizes
