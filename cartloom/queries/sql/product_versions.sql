SELECT id AS product_id, title, CASE WHEN isfinite(price) THEN price END AS price, category,
       description, image AS image_url,
       CASE WHEN isfinite(p.rating.rate) THEN p.rating.rate END AS rating,
       p.rating.count AS rating_count, source_file, loaded_at
FROM raw_products p
