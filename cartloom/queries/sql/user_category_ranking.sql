SELECT user_id, category, sum(quantity)::BIGINT AS items_in_category,
       round(sum(dollars), 2)::DOUBLE AS category_spend,
       row_number() OVER (
         PARTITION BY user_id ORDER BY sum(quantity) DESC NULLS FIRST, category NULLS LAST)::INT
         AS category_rank
FROM {{exact_lines}}
WHERE user_id IS NOT NULL
GROUP BY user_id, category
