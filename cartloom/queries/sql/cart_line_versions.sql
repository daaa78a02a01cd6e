SELECT id AS cart_id, user_id,
       CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}') AND date_text NOT LIKE '0000%'
            THEN try_cast(left(date_text, 10) AS DATE) END AS cart_date,
       line.product_id AS product_id, line.quantity AS quantity, source_file, loaded_at
FROM (SELECT *, unnest(products) AS line FROM raw_carts)
