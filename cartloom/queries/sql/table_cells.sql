-- Every cell of the seven tables outside their keys, as JSON text, with its row's key.
WITH whole_rows(table_name, key_columns, fields) AS (
  SELECT 'stg_products', ['product_id'], to_json(t) FROM {{stage_products}} t
  UNION ALL SELECT 'stg_users', ['user_id'], to_json(t) FROM {{stage_users}} t
  UNION ALL SELECT 'stg_carts', ['cart_id', 'product_id'], to_json(t) FROM {{stage_carts}} t
  UNION ALL SELECT 'order_items', ['cart_id', 'product_id'], to_json(t) FROM {{order_items}} t
  UNION ALL SELECT 'user_purchase_summary', ['user_id'], to_json(t) FROM {{user_purchase_summary}} t
  UNION ALL SELECT 'revenue_by_category', ['category'], to_json(t) FROM {{revenue_by_category}} t
  UNION ALL SELECT 'user_features', ['user_id'], to_json(t) FROM {{user_features}} t)
SELECT table_name, column_name, row_key, (fields -> column_name)::VARCHAR AS cell,
       json_type(fields -> column_name) = 'DOUBLE' AS is_double
FROM (SELECT *, unnest(json_keys(fields)) AS column_name,
             to_json([json_extract(fields, name) FOR name IN key_columns])::VARCHAR AS row_key
      FROM whole_rows)
WHERE NOT list_contains(key_columns, column_name)
