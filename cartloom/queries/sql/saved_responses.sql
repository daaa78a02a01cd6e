SELECT endpoint || strftime(run_started_at, '_%Y%m%d_%H%M%S_')
         || lpad(page::VARCHAR, greatest(6, length(page::VARCHAR))::INT, '0')
         || '.json' AS file_name,
       endpoint, response_id, run_started_at AS saved_at, body
FROM api_responses
WHERE http_status BETWEEN 200 AND 399
  AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
QUALIFY response_id = max(response_id) OVER (PARTITION BY file_name)
