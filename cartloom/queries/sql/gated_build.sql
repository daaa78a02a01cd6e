-- What becomes of each table if none is built until all tables upstream have passed their checks.
WITH built AS (
  SELECT table_name, row_count, count(*) FILTER (failures > 0) AS failed_checks
  FROM {{warehouse_full_refresh}} JOIN {{data_test_suite}} USING (table_name)
  GROUP BY ALL),
lineage(table_name, upstream) AS (VALUES
  ('stg_products', []), ('stg_users', []), ('stg_carts', []),
  ('order_items', ['stg_carts', 'stg_products']),
  ('revenue_by_category', ['stg_carts', 'stg_products', 'order_items']),
  ('user_purchase_summary', ['stg_carts', 'stg_products', 'order_items', 'stg_users']),
  ('user_features',
   ['stg_carts', 'stg_products', 'order_items', 'stg_users', 'user_purchase_summary'])),
reached AS (
  SELECT *, NOT EXISTS (FROM built b
                        WHERE b.failed_checks > 0 AND list_contains(upstream, b.table_name)) AS run
  FROM lineage JOIN built USING (table_name))
SELECT table_name,
       CASE WHEN NOT run THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END
         AS status,
       if(run, row_count, NULL) AS row_count, if(run, failed_checks, NULL) AS failed_checks,
       if(table_name = 'stg_carts',
          (SELECT coalesce(sum(line_count), 0)::BIGINT FROM {{check_relationships}}), NULL)
         AS broken_references
FROM reached
