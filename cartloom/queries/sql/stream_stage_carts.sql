SELECT * FROM {{newest_cart_lines}}
