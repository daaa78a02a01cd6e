WITH RECURSIVE owners AS (SELECT DISTINCT id, user_id FROM raw_carts),
links AS (
  SELECT DISTINCT a.user_id AS one, b.user_id AS other
  FROM owners a JOIN owners b ON a.id = b.id AND a.user_id <> b.user_id),
reached(user_id, origin) AS (
  SELECT one, one FROM links GROUP BY one HAVING one < min(other)
  UNION
  SELECT other, origin FROM reached JOIN links ON one = user_id WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
