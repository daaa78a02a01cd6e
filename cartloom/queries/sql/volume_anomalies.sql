WITH landed AS {{landed_records}},
calendar AS (
  SELECT unnest(['products', 'users', 'carts']) AS entity, pull_day
  FROM (SELECT unnest(generate_series(min(pull_day), max(pull_day), INTERVAL 1 DAY))::DATE
                 AS pull_day
        FROM landed)),
daily AS (
  SELECT entity, pull_day, count(source_file) AS records
  FROM calendar LEFT JOIN landed USING (entity, pull_day)
  GROUP BY ALL),
compared AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN median(records) OVER w END::BIGINT AS baseline
  FROM daily
  WINDOW w AS (PARTITION BY entity ORDER BY pull_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN records = 0 THEN 'empty'
               WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline'
               WHEN records >= 10 * baseline THEN 'tenfold'
               WHEN records >= 2 * baseline THEN 'doubled'
               ELSE 'normal' END AS verdict
FROM compared
