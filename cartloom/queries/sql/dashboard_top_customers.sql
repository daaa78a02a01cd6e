SELECT user_id, full_name, total_orders, total_items_purchased, total_spend, avg_order_value,
       favorite_category
FROM {{user_purchase_summary}}
ORDER BY total_spend DESC NULLS FIRST, user_id NULLS LAST
LIMIT 10
