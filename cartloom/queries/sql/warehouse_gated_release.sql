WITH attempts AS (
  SELECT 1 AS attempt, *
  FROM (WITH fetched_files AS {{saved_responses}},
        raw_products AS {{products_in_files}},
        raw_users AS {{users_in_files}},
        raw_carts AS {{carts_in_files}}
        FROM {{gated_build}})
  UNION ALL SELECT 2, * FROM {{gated_build}}),
judged AS (
  SELECT *, bool_and(status = 'passed') OVER (PARTITION BY attempt) AS released FROM attempts)
SELECT * EXCLUDE (released),
       last_value(if(released, row_count, NULL) IGNORE NULLS)
         OVER (PARTITION BY table_name ORDER BY attempt) AS production_rows
FROM judged
