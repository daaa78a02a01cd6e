WITH raw_carts AS (
  SELECT * FROM raw_carts QUALIFY source_file = max(source_file) OVER (PARTITION BY id))
SELECT * FROM {{stage_carts}}
