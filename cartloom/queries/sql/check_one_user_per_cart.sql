SELECT cart_id, count(DISTINCT user_id) AS user_count
FROM {{stage_carts}}
GROUP BY cart_id
HAVING user_count > 1
