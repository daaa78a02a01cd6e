SELECT file_name, endpoint, response_id, json_array_length(body)::BIGINT AS record_count
FROM {{saved_responses}}
