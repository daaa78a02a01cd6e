WITH products AS {{stage_products}},
users AS {{stage_users}},
carts AS {{stage_carts}},
counts AS (
  SELECT 'stg_products' AS table_name, * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products) ON COLUMNS(*))
  UNION ALL SELECT 'stg_users', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM users) ON COLUMNS(*))
  UNION ALL SELECT 'stg_carts', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM carts) ON COLUMNS(*)))
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count
FROM counts
