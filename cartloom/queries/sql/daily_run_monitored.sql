WITH pulled AS (
  SELECT endpoint AS entity, saved_at::DATE AS pull_day, sum(json_array_length(body)) AS records
  FROM {{saved_responses}}
  GROUP BY ALL),
lost AS (
  SELECT endpoint AS entity, run_started_at::DATE AS pull_day, sum(lost_pages) AS lost_pages
  FROM {{fetch_completeness}}
  GROUP BY ALL),
volumes AS (
  SELECT entity, pull_day AS earlier_day, sum(records) AS volume
  FROM (FROM pulled UNION ALL SELECT entity, pull_day, 1 FROM {{landed_records}})
  GROUP BY ALL
  HAVING volume > 0),
days AS (
  SELECT DISTINCT unnest(['products', 'users', 'carts']) AS entity, run_started_at::DATE AS pull_day
  FROM api_responses),
history AS (
  SELECT entity, pull_day, median(volume::DOUBLE) AS baseline,
         min(pull_day - earlier_day)::INT AS gap_days
  FROM (FROM days JOIN volumes USING (entity)
        WHERE earlier_day < pull_day
        QUALIFY row_number() OVER (PARTITION BY entity, pull_day ORDER BY earlier_day DESC) <= 7)
  GROUP BY ALL),
judged AS (
  SELECT entity, pull_day, coalesce(records, 0)::BIGINT AS records,
         coalesce(lost_pages, 0)::BIGINT AS lost_pages, baseline, gap_days,
         CASE WHEN coalesce(records, 0) = 0 THEN 'empty'
              WHEN baseline IS NULL THEN 'no_baseline'
              WHEN records >= 10 * baseline THEN 'tenfold'
              WHEN records >= 2 * baseline THEN 'doubled'
              ELSE 'normal' END AS verdict
  FROM days
  LEFT JOIN pulled USING (entity, pull_day)
  LEFT JOIN lost USING (entity, pull_day)
  LEFT JOIN history USING (entity, pull_day))
SELECT *, verdict IN ('empty', 'doubled', 'tenfold') OR lost_pages > 0
            OR coalesce(gap_days, 0) > 1 AS alert
FROM judged
