WITH daily AS (
  SELECT product_id, price, category,
         try_strptime(regexp_extract(source_file, '^[^_]*_(\d{8})', 1), '%Y%m%d')::DATE AS pull_day
  FROM {{product_versions}}
  WHERE product_id IS NOT NULL AND pull_day IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY product_id, pull_day
    ORDER BY source_file DESC, title DESC, price DESC, category DESC) = 1),
starts AS (
  SELECT * FROM daily
  QUALIFY (price, category) IS DISTINCT FROM
          lag((price, category)) OVER (PARTITION BY product_id ORDER BY pull_day))
SELECT product_id, pull_day AS valid_from,
       lead(pull_day) OVER (PARTITION BY product_id ORDER BY pull_day) AS valid_to, price, category
FROM starts
