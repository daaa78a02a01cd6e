SELECT cart_id, user_id, cart_date, product_id, title AS product_name, category,
       price AS unit_price, quantity, quantity * price AS revenue
FROM {{stage_carts}} JOIN {{stage_products}} USING (product_id)
