WITH batch AS (WITH raw_products AS {{products_in_files}} SELECT * FROM {{newest_products}})
SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_key = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS is_new FROM {{newest_products}} UNION ALL SELECT *, true FROM batch)
WINDOW same_key AS (PARTITION BY product_id)
QUALIFY row_number() OVER (same_key ORDER BY source_file DESC, is_new) = 1
