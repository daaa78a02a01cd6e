WITH products AS {{stage_products}}, users AS {{stage_users}}, lines AS {{stage_carts}},
results(table_name, column_name, check_name, failures) AS (
  SELECT 'stg_products', 'price', 'positive', count(*) FROM products WHERE price <= 0
  UNION ALL SELECT 'stg_products', 'rating', 'zero_to_five', count(*)
  FROM products WHERE rating < 0 OR rating > 5
  UNION ALL SELECT 'stg_carts', 'product_id', 'relationship', count(product_id)
  FROM lines ANTI JOIN products USING (product_id)
  UNION ALL SELECT 'stg_carts', 'user_id', 'relationship', count(user_id)
  FROM lines ANTI JOIN users USING (user_id)
  UNION ALL SELECT 'stg_users', 'email', 'unique', count(*)
  FROM (SELECT email FROM users GROUP BY ALL HAVING count(email) > 1)
  UNION ALL SELECT 'stg_carts', 'cart_id, product_id', 'unique', count(cart_id + product_id)
  FROM (SELECT cart_id, product_id FROM lines GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'stg_carts', 'quantity', 'positive', count(*) FROM lines WHERE quantity <= 0
  UNION ALL SELECT 'stg_carts', 'cart_date', 'not_null', count(*) - count(cart_date) FROM lines
  UNION ALL SELECT 'stg_carts', 'cart_date', 'after_1970', count(*)
  FROM lines WHERE year(cart_date) <= 1970
  UNION ALL SELECT 'order_items', 'cart_id, product_id', 'unique', count(cart_id + product_id)
  FROM (SELECT cart_id, product_id FROM {{order_items}} GROUP BY ALL HAVING count(*) > 1))
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM results
