SELECT * EXCLUDE (source_file) FROM {{newest_cart_lines}}
