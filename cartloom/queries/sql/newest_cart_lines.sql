SELECT * EXCLUDE (loaded_at)
FROM {{cart_line_versions}}
QUALIFY row_number() OVER (
  PARTITION BY cart_id, product_id
  ORDER BY source_file DESC, user_id DESC, cart_date DESC, quantity DESC) = 1
