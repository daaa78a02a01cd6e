WITH month_ends AS (
  SELECT DISTINCT last_day(load_day) AS as_of FROM {{landed_records}} WHERE entity <> 'users'),
products AS (
  SELECT as_of, product_id, category, price::VARCHAR::DECIMAL(24, 9) AS exact_price
  FROM {{product_versions}} JOIN month_ends ON loaded_at::DATE <= as_of
  QUALIFY row_number() OVER (
    PARTITION BY as_of, product_id
    ORDER BY source_file DESC, title DESC, price DESC, category DESC) = 1),
lines AS (
  SELECT *
  FROM {{cart_line_versions}} JOIN month_ends ON loaded_at::DATE <= as_of
  QUALIFY row_number() OVER (
    PARTITION BY as_of, cart_id, product_id
    ORDER BY source_file DESC, user_id DESC, cart_date DESC, quantity DESC) = 1)
SELECT as_of, category, count(DISTINCT cart_id) AS total_orders,
       count(DISTINCT user_id) AS unique_customers, sum(quantity)::BIGINT AS total_items_sold,
       round(sum(exact_price * quantity), 2)::DOUBLE AS total_revenue
FROM lines JOIN products USING (as_of, product_id)
GROUP BY ALL
