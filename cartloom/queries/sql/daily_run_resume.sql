WITH fetched_files AS {{saved_responses}},
raw_products AS {{products_in_files}},
raw_users AS {{users_in_files}},
raw_carts AS {{carts_in_files}}
SELECT * FROM {{user_purchase_summary}}
