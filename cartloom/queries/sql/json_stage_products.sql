WITH raw_products AS {{products_in_files}}
SELECT * FROM {{stage_products}}
