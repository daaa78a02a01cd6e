WITH earlier AS (
  WITH cutoff AS (SELECT max(load_day) - 7 FROM {{landed_records}}),
  raw_products AS (SELECT * FROM raw_products WHERE loaded_at::DATE <= (FROM cutoff)),
  raw_users AS (SELECT * FROM raw_users WHERE loaded_at::DATE <= (FROM cutoff)),
  raw_carts AS (SELECT * FROM raw_carts WHERE loaded_at::DATE <= (FROM cutoff))
  SELECT * FROM {{user_features}}),
features AS (
  SELECT *, false AS is_current FROM earlier UNION ALL SELECT *, true FROM {{user_features}}),
numbers AS (
  SELECT is_current,
         unnest(['total_orders', 'total_items_purchased', 'total_spend', 'avg_item_spend',
                 'avg_order_value', 'unique_categories_bought']) AS feature,
         unnest([total_orders, total_items_purchased, total_spend, avg_item_spend,
                 avg_order_value, unique_categories_bought]) AS number
  FROM features),
cells AS (
  SELECT is_current, feature,
         list_sum([(number >= 2 ** bit)::INT FOR bit IN range(63)])::VARCHAR AS bin
  FROM numbers
  UNION ALL SELECT is_current, 'city', city FROM features
  UNION ALL SELECT is_current, 'favorite_category', favorite_category FROM features),
counted AS (
  SELECT feature, count(*) FILTER (NOT is_current) AS was, count(*) FILTER (is_current) AS has
  FROM cells
  GROUP BY feature, bin),
shares AS (
  SELECT *, (was + 0.5) / sum(was + 0.5) OVER (PARTITION BY feature) AS share_then,
         (has + 0.5) / sum(has + 0.5) OVER (PARTITION BY feature) AS share_now
  FROM counted)
SELECT feature, sum(was)::BIGINT AS earlier_users, sum(has)::BIGINT AS current_users,
       sum((share_now - share_then) * ln(share_now / share_then)) AS stability_index,
       stability_index > 0.1 AS has_drifted
FROM shares
GROUP BY feature
