-- The records of all three entities, with the product ids that complete their staging keys.
SELECT *, loaded_at::DATE AS load_day,
       try_strptime(regexp_extract(source_file, '^[^_]*_(\d{8})', 1), '%Y%m%d')::DATE AS pull_day
FROM (
  SELECT 'products' AS entity, id, [NULL::BIGINT] AS product_ids, source_file, loaded_at
  FROM raw_products
  UNION ALL SELECT 'users', id, [NULL], source_file, loaded_at FROM raw_users
  UNION ALL SELECT 'carts', id, [p.product_id FOR p IN products], source_file, loaded_at
            FROM raw_carts)
