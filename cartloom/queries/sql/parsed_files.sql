SELECT file_name, saved_at, split_part(file_name, '_', 1) AS entity,
       CASE WHEN NOT regexp_full_match(file_name, '(?s)(products|users|carts)_.*\.json')
              THEN 'bad_name'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(body) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'empty') THEN json_extract(body, '$[*]') END AS records
FROM fetched_files
