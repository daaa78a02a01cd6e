WITH chosen AS (
  SELECT source_file, pull_day FROM {{landed_records}} WHERE entity = 'carts'
  QUALIFY pull_day = max(pull_day) OVER ()),
raw_carts AS (SELECT * FROM raw_carts SEMI JOIN chosen USING (source_file))
SELECT *, (SELECT max(pull_day) FROM chosen) AS dt FROM {{stage_carts}}
