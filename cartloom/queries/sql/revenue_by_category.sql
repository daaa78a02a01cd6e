SELECT category, total_orders, unique_customers, total_items_sold,
       (2 * nanos + sign(nanos) * cent) // (2 * cent) / 100 AS total_revenue,
       (2 * prices + sign(prices) * priced * cent) // (2 * nullif(priced, 0) * cent) / 100
         AS avg_product_price,
       (2 * nanos + sign(nanos) * unique_customers * cent)
         // (2 * nullif(unique_customers, 0) * cent) / 100 AS revenue_per_customer,
       unique_products_sold
FROM (
  SELECT category, count(DISTINCT cart_id) AS total_orders,
         count(DISTINCT user_id) AS unique_customers, sum(quantity)::BIGINT AS total_items_sold,
         sum(nanos) AS nanos, sum(nano_price) AS prices, count(nano_price) AS priced,
         count(DISTINCT product_id) AS unique_products_sold, 10000000 AS cent
  FROM {{exact_lines}}
  GROUP BY category)
