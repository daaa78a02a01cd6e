SELECT entity, pull_day AS dt, count(DISTINCT source_file) AS files, count(*) AS records,
       count(*) FILTER (load_day > pull_day) AS late_records
FROM {{landed_records}}
GROUP BY ALL
