SELECT id AS cart_id, count(*) AS user_count, list(seen ORDER BY seen)[2] AS conflict_at
FROM (
  SELECT id, user_id, min(loaded_at) AS seen
  FROM raw_carts
  WHERE id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY ALL)
GROUP BY id
HAVING user_count > 1
