WITH findings(monitor, subject, found_on) AS (
  SELECT 'volume', entity, pull_day FROM {{volume_anomalies}}
  WHERE verdict IN ('empty', 'doubled', 'tenfold')
  UNION ALL SELECT 'freshness', entity, check_day FROM {{freshness_anomalies}} WHERE is_stale
  UNION ALL SELECT 'dimension', category, cart_date FROM {{dimension_anomalies}} WHERE is_anomaly)
SELECT monitor, subject, min(found_on) AS first_day, max(found_on) AS last_day,
       count(*) AS day_count
FROM (
  SELECT *, found_on - row_number() OVER (PARTITION BY monitor, subject ORDER BY found_on)::INT
              AS streak
  FROM findings)
GROUP BY monitor, subject, streak
