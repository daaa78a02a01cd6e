WITH months AS (
  SELECT category, date_trunc('month', cart_date)::DATE AS month_start,
         count(DISTINCT cart_id) AS total_orders, count(DISTINCT user_id) AS unique_customers,
         sum(dollars) AS dollars
  FROM {{exact_lines}}
  WHERE cart_date IS NOT NULL
  GROUP BY ALL)
SELECT m.* EXCLUDE (dollars), round(m.dollars, 2)::DOUBLE AS total_revenue,
       round(p.dollars, 2)::DOUBLE AS previous_revenue,
       round(sum(m.dollars) OVER (PARTITION BY m.category ORDER BY m.month_start), 2)::DOUBLE
         AS running_revenue
FROM months m
LEFT JOIN months p
  ON p.category IS NOT DISTINCT FROM m.category AND p.month_start + INTERVAL 1 MONTH = m.month_start
