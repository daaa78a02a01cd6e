SELECT entity, source_file, loaded_at, id AS record_id, count(*) AS copies
FROM {{landed_records}}
WHERE id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
