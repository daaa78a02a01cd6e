SELECT * FROM {{newest_products}}
