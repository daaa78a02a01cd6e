WITH lines AS {{stage_carts}}
SELECT 'product_id' AS column_name, product_id AS missing_id, count(*) AS line_count,
       count(DISTINCT cart_id) AS cart_count
FROM lines ANTI JOIN raw_products ON id = product_id
WHERE product_id IS NOT NULL
GROUP BY product_id
UNION ALL
SELECT 'user_id', user_id, count(*), count(DISTINCT cart_id)
FROM lines ANTI JOIN raw_users ON id = user_id
WHERE user_id IS NOT NULL
GROUP BY user_id
