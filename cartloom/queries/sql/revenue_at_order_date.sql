SELECT category, count(*) AS line_count, count(*) FILTER (comparable) AS comparable_lines,
       count(*) FILTER (comparable AND price <> unit_price) AS repriced_lines,
       round(sum(dollars) FILTER (comparable), 2)::DOUBLE AS revenue_now,
       round(sum(price::VARCHAR::DECIMAL(24, 9) * quantity) FILTER (comparable), 2)::DOUBLE
         AS revenue_then
FROM (
  SELECT l.*, h.price, h.price IS NOT NULL AND l.revenue IS NOT NULL AS comparable
  FROM {{exact_lines}} l
  LEFT JOIN {{product_price_history}} h
    ON h.product_id = l.product_id AND valid_from <= cart_date
   AND (valid_to IS NULL OR cart_date < valid_to))
GROUP BY category
