WITH updated AS {{user_purchase_summary}},
base AS (
  WITH cutoff AS (SELECT max(load_day) FROM {{landed_records}}),
  raw_products AS (SELECT * FROM raw_products WHERE loaded_at < (FROM cutoff)),
  raw_users AS (SELECT * FROM raw_users WHERE loaded_at < (FROM cutoff)),
  raw_carts AS (SELECT * FROM raw_carts WHERE loaded_at < (FROM cutoff))
  SELECT * FROM {{user_purchase_summary}})
SELECT *, true AS is_changed FROM (FROM updated EXCEPT FROM base)
UNION ALL SELECT *, false FROM (FROM updated INTERSECT FROM base)
