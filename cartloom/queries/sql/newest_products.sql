SELECT * EXCLUDE (loaded_at)
FROM {{product_versions}}
QUALIFY row_number() OVER (
  PARTITION BY product_id
  ORDER BY source_file DESC, title DESC, price DESC, category DESC, description DESC,
           image_url DESC, rating DESC, rating_count DESC) = 1
