SELECT table_name, column_name, cart_id, product_id, user_id, category
FROM {{checked_cells}}
WHERE cell IS NULL
