WITH lines AS (SELECT * FROM {{exact_lines}} LEFT JOIN {{stage_users}} USING (user_id)),
totals AS (
  SELECT city, count(DISTINCT cart_id) AS total_orders, count(DISTINCT user_id) AS users,
         sum(nanos) AS nanos, 10000000 AS cent
  FROM lines
  GROUP BY city),
best AS (
  SELECT city, category FROM lines GROUP BY city, category
  QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY sum(quantity) DESC NULLS FIRST, category NULLS LAST) = 1)
SELECT totals.city, total_orders, users AS unique_customers,
       (2 * nanos + sign(nanos) * cent) // (2 * cent) / 100 AS total_revenue,
       (2 * nanos + sign(nanos) * users * cent) // (2 * nullif(users, 0) * cent) / 100
         AS revenue_per_customer,
       category AS top_category
FROM totals JOIN best ON totals.city IS NOT DISTINCT FROM best.city
