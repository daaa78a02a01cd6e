SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)::INT
         AS product_rank,
       product_id, product_name, total_revenue, units_sold, unique_customers
FROM (
  SELECT category, product_id, product_name, round(sum(dollars), 2)::DOUBLE AS total_revenue,
         sum(quantity)::BIGINT AS units_sold, count(DISTINCT user_id) AS unique_customers
  FROM {{exact_lines}}
  GROUP BY ALL)
WHERE total_revenue IS NOT NULL
QUALIFY product_rank <= 10
