SELECT user_id, category AS favorite_category, items_in_category
FROM {{user_category_ranking}}
WHERE category_rank = 1
