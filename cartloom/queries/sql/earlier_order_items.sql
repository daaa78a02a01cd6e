-- The order lines without the last day on which products or carts were loaded.
WITH cutoff AS (SELECT max(load_day) FROM {{landed_records}} WHERE entity <> 'users'),
raw_products AS (SELECT * FROM raw_products WHERE loaded_at < (FROM cutoff)),
raw_carts AS (SELECT * FROM raw_carts WHERE loaded_at < (FROM cutoff))
SELECT * FROM {{exact_lines}}
