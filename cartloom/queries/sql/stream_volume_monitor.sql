SELECT load_day, count(*) AS records, count(DISTINCT source_file) AS files,
       count(*) FILTER (load_day > pull_day) AS late_records,
       max(load_day - pull_day)::INT AS max_delay_days
FROM {{landed_records}}
WHERE entity = 'carts'
GROUP BY load_day
