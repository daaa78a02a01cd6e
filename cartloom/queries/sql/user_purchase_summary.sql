WITH totals AS (
  SELECT user_id, count(DISTINCT cart_id) AS orders, count(*) AS lines, sum(nanos) AS nanos,
         count(nanos) AS priced, (round(sum(dollars), 2) * 100)::HUGEINT AS cents,
         count(DISTINCT category) AS categories, min(cart_date) AS first_order_date,
         max(cart_date) AS last_order_date, 10000000 AS cent
  FROM {{exact_lines}}
  GROUP BY user_id),
favorites AS (SELECT user_id, category FROM {{user_category_ranking}} WHERE category_rank = 1)
SELECT user_id, first_name || ' ' || last_name AS full_name, orders AS total_orders,
       lines AS total_items_purchased, cents / 100 AS total_spend,
       (2 * nanos + sign(nanos) * priced * cent) // (2 * nullif(priced, 0) * cent) / 100
         AS avg_item_spend,
       (2 * cents + sign(cents) * orders) // (2 * nullif(orders, 0)) / 100 AS avg_order_value,
       categories AS unique_categories_bought, category AS favorite_category,
       first_order_date, last_order_date
FROM totals LEFT JOIN favorites USING (user_id) LEFT JOIN {{stage_users}} USING (user_id)
