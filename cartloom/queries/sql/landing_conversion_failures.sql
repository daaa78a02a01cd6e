WITH records AS {{file_records}},
numeric_fields(entity, field) AS (VALUES
  ('products', 'id'), ('products', 'price'), ('products', 'rating.rate'),
  ('products', 'rating.count'), ('users', 'id'), ('users', 'address.number'), ('carts', 'id'),
  ('carts', 'userId')),
object_fields(entity, field) AS (VALUES
  ('products', 'rating'), ('users', 'name'), ('users', 'address'),
  ('users', 'address.geolocation')),
lines AS (
  SELECT entity, source_file, unnest(json_extract(r, '$.products[*]')) AS line
  FROM records
  WHERE entity = 'carts'),
numbers AS (
  SELECT entity, source_file, field, r ->> ('$.' || field) AS written
  FROM records JOIN numeric_fields USING (entity)
  UNION ALL SELECT entity, source_file, 'products[].productId', line ->> '$.productId' FROM lines
  UNION ALL SELECT entity, source_file, 'products[].quantity', line ->> '$.quantity' FROM lines),
objects(entity, source_file, field, found) AS (
  SELECT entity, source_file, field, r -> ('$.' || field)
  FROM records JOIN object_fields USING (entity)
  UNION ALL SELECT entity, source_file, '$', r FROM records
  UNION ALL SELECT entity, source_file, 'products[]', line FROM lines),
failures AS (
  SELECT entity, source_file, field, found ->> '$' AS written
  FROM objects
  WHERE json_type(found) NOT IN ('OBJECT', 'NULL')
  UNION ALL
  SELECT * FROM numbers WHERE NOT regexp_full_match(written, '-?\d+(\.\d+)?')
  UNION ALL
  SELECT entity, source_file, 'products', r ->> '$.products'
  FROM records
  WHERE entity = 'carts' AND json_type(r, '$.products') NOT IN ('ARRAY', 'NULL'))
SELECT entity, field, count(*) AS failures, count(DISTINCT source_file) AS files,
       min(written) AS example
FROM failures
GROUP BY ALL
