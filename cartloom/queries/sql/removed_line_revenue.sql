SELECT category, count(*) AS line_count, count(*) FILTER (kept IS NULL) AS removed_lines,
       round(sum(dollars), 2)::DOUBLE AS total_revenue,
       round(sum(dollars) FILTER (kept IS NULL), 2)::DOUBLE AS removed_revenue
FROM {{exact_lines}} l
LEFT JOIN (SELECT cart_id, product_id, true AS kept FROM {{stage_carts_snapshot}}) s
  ON s.cart_id IS NOT DISTINCT FROM l.cart_id AND s.product_id = l.product_id
GROUP BY category
