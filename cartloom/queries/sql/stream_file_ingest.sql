SELECT source_file AS file_name, record_index, entity, id AS record_id, loaded_at
FROM {{file_records}}
