SELECT total_customers, total_orders, total_revenue, total_items_sold,
       '$' || CASE WHEN cents < 0 THEN '-' ELSE '' END
           || format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100) AS revenue_label
FROM (
  SELECT count(DISTINCT user_id) AS total_customers, count(DISTINCT cart_id) AS total_orders,
         sum(dollars)::DOUBLE AS total_revenue, count(*) AS total_items_sold,
         (round(sum(dollars), 2) * 100)::BIGINT AS cents
  FROM {{exact_lines}})
