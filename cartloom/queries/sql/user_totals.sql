SELECT * EXCLUDE (full_name) FROM {{user_purchase_summary}}
