SELECT file_name, split_part(file_name, '_', 1) AS entity,
       'raw/' || entity || '/' || file_name AS target_path, strlen(body) AS size_bytes
FROM fetched_files
WHERE ends_with(file_name, '.json')
