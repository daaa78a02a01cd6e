WITH fetched_files AS {{saved_responses}},
raw_products AS {{products_in_files}},
raw_users AS {{users_in_files}},
raw_carts AS {{carts_in_files}}
SELECT table_name, row_count, control_total, count(*) FILTER (failures > 0) AS failed_checks
FROM {{warehouse_full_refresh}} JOIN {{data_test_suite}} USING (table_name)
GROUP BY ALL
