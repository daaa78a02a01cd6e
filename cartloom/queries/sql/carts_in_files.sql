SELECT id,
       round(try_cast(
         regexp_extract(r ->> '$.userId', '^-?\d+(\.\d+)?$') AS DECIMAL(38, 18)))::BIGINT
         AS user_id,
       r ->> '$.date' AS date_text,
       [{'product_id': round(try_cast(
           regexp_extract(p ->> '$.productId', '^-?\d+(\.\d+)?$') AS DECIMAL(38, 18)))::BIGINT,
         'quantity': round(try_cast(
           regexp_extract(p ->> '$.quantity', '^-?\d+(\.\d+)?$') AS DECIMAL(38, 18)))::BIGINT}
        FOR p IN json_extract(r, '$.products[*]')] AS products,
       source_file, loaded_at
FROM {{file_records}}
WHERE entity = 'carts'
