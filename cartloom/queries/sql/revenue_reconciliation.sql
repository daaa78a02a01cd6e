SELECT landed_lines, staged_lines, order_lines, staged_lines - order_lines AS dropped_lines,
       unpriced_lines, line_revenue,
       (SELECT fsum(total_revenue) FROM {{revenue_by_category}}) AS category_revenue,
       (SELECT fsum(total_spend) FROM {{user_purchase_summary}}) AS user_spend,
       (SELECT fsum(total_spend) FROM {{user_features}}) AS feature_spend
FROM (
  SELECT (SELECT count(*) FROM {{cart_line_versions}}) AS landed_lines,
         (SELECT count(*) FROM {{stage_carts}}) AS staged_lines, count(*) AS order_lines,
         count(*) FILTER (revenue IS NULL) AS unpriced_lines, sum(dollars)::DOUBLE AS line_revenue
  FROM {{exact_lines}})
