SELECT id, r ->> '$.title' AS title, try_cast(numbers[1] AS DOUBLE) AS price,
       r ->> '$.category' AS category, r ->> '$.description' AS description,
       r ->> '$.image' AS image,
       {'rate': try_cast(numbers[2] AS DOUBLE),
        'count': round(try_cast(numbers[3] AS DECIMAL(38, 18)))::BIGINT} AS rating,
       source_file, loaded_at
FROM (
  SELECT *, [regexp_extract(n, '^-?\d+(\.\d+)?$')
             FOR n IN (r ->> ['$.price', '$.rating.rate', '$.rating.count'])] AS numbers
  FROM {{file_records}}
  WHERE entity = 'products')
