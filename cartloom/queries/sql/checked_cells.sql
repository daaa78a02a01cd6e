-- Every checked column of every row of the seven tables, with the row's identifying columns.
SELECT 'stg_products' AS table_name, 'product_id' AS column_name, product_id::VARCHAR AS cell,
       product_id, category
FROM {{stage_products}}
UNION ALL BY NAME
SELECT 'stg_users' AS table_name, 'user_id' AS column_name, user_id::VARCHAR AS cell, user_id
FROM {{stage_users}}
UNION ALL BY NAME
SELECT 'stg_carts' AS table_name, unnest(['cart_id', 'product_id', 'user_id']) AS column_name,
       unnest([cart_id, product_id, user_id]::VARCHAR[]) AS cell, cart_id, product_id, user_id
FROM {{stage_carts}}
UNION ALL BY NAME
SELECT 'order_items' AS table_name, unnest(['cart_id', 'product_id', 'revenue']) AS column_name,
       unnest([cart_id, product_id, revenue]::VARCHAR[]) AS cell,
       cart_id, product_id, user_id, category
FROM {{order_items}}
UNION ALL BY NAME
SELECT 'user_purchase_summary' AS table_name, unnest(['user_id', 'total_spend']) AS column_name,
       unnest([user_id::VARCHAR, total_spend::VARCHAR]) AS cell, user_id
FROM {{user_purchase_summary}}
UNION ALL BY NAME
SELECT 'revenue_by_category' AS table_name, unnest(['category', 'total_revenue']) AS column_name,
       unnest([category, total_revenue::VARCHAR]) AS cell, category
FROM {{revenue_by_category}}
UNION ALL BY NAME
SELECT 'user_features' AS table_name, unnest(['user_id', 'favorite_category']) AS column_name,
       unnest([user_id::VARCHAR, favorite_category]) AS cell, user_id
FROM {{user_features}}
