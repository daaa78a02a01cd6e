WITH declared(table_name, column_name, checks) AS (VALUES
  ('stg_products', 'product_id', ['not_null', 'unique']),
  ('stg_users', 'user_id', ['not_null', 'unique']),
  ('stg_carts', 'cart_id', ['not_null', 'one_user_per_cart']),
  ('stg_carts', 'product_id', ['not_null']),
  ('stg_carts', 'user_id', ['not_null']),
  ('order_items', 'cart_id', ['not_null']),
  ('order_items', 'product_id', ['not_null']),
  ('order_items', 'revenue', ['not_null']),
  ('user_purchase_summary', 'user_id', ['not_null', 'unique']),
  ('user_purchase_summary', 'total_spend', ['not_null']),
  ('revenue_by_category', 'category', ['not_null', 'unique']),
  ('revenue_by_category', 'total_revenue', ['not_null']),
  ('user_features', 'user_id', ['not_null', 'unique']),
  ('user_features', 'favorite_category', ['not_null'])),
counted AS (
  SELECT table_name, column_name, sum(copies) FILTER (cell IS NULL) AS empty_cells,
         count(cell) FILTER (copies > 1) AS repeated
  FROM (SELECT table_name, column_name, cell, count(*) AS copies
        FROM {{checked_cells}} GROUP BY ALL)
  GROUP BY ALL),
results AS (
  SELECT table_name, column_name, check_name,
         CASE check_name
           WHEN 'not_null' THEN coalesce(empty_cells, 0)
           WHEN 'unique' THEN coalesce(repeated, 0)
           ELSE (SELECT count(*) FROM {{check_one_user_per_cart}}) END::BIGINT AS failures
  FROM (SELECT *, unnest(checks) AS check_name FROM declared)
  LEFT JOIN counted USING (table_name, column_name))
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM results
