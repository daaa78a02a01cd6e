SELECT * EXCLUDE (source_file) FROM {{newest_products}}
