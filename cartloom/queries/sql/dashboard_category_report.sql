SELECT category, total_revenue, unique_customers, total_items_sold, revenue_per_customer
FROM {{revenue_by_category}}
ORDER BY total_revenue DESC NULLS FIRST, category NULLS FIRST
