SELECT file_name, status, len(records) AS record_count,
       len([r FOR r IN records IF (r ->> '$.id') IS NULL]) AS records_without_id
FROM {{parsed_files}}
