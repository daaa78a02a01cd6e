SELECT user_id, total_orders, total_items_purchased, total_spend, avg_item_spend, avg_order_value,
       favorite_category, unique_categories_bought, city
FROM {{user_purchase_summary}} JOIN {{stage_users}} USING (user_id)
