WITH raw_carts AS {{carts_in_files}}
SELECT * FROM {{stage_carts}}
