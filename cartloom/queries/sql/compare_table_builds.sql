SELECT user_id, category, quantity, count(*) FILTER (expected) AS expected_rows,
       count(*) FILTER (NOT expected) AS actual_rows
FROM (
  SELECT user_id, category, quantity, true AS expected FROM {{earlier_order_items}}
  UNION ALL SELECT user_id, category, quantity, false FROM {{order_items}})
GROUP BY ALL
HAVING expected_rows <> actual_rows
