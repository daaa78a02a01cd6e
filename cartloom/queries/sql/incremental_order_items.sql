SELECT a.*, CASE WHEN b.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM {{order_items}} a
LEFT JOIN {{earlier_order_items}} b
  ON a.cart_id IS NOT DISTINCT FROM b.cart_id AND a.product_id = b.product_id
WHERE (a.product_id, a.user_id, a.cart_date, a.product_name, a.category, a.unit_price, a.quantity)
  IS DISTINCT FROM
      (b.product_id, b.user_id, b.cart_date, b.product_name, b.category, b.unit_price, b.quantity)
