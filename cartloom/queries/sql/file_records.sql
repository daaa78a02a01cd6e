SELECT *, round(try_cast(
         regexp_extract(r ->> '$.id', '^-?\d+(\.\d+)?$') AS DECIMAL(38, 18)))::BIGINT AS id
FROM (
  SELECT file_name AS source_file, saved_at AS loaded_at, entity, unnest(records) AS r,
         (generate_subscripts(records, 1) - 1)::INT AS record_index
  FROM {{parsed_files}})
