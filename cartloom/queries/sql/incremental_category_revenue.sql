SELECT a.*, previous_revenue
FROM {{revenue_by_category}} a
LEFT JOIN (
  SELECT category, round(sum(dollars), 2)::DOUBLE AS previous_revenue
  FROM {{earlier_order_items}}
  GROUP BY category) b ON a.category IS NOT DISTINCT FROM b.category
