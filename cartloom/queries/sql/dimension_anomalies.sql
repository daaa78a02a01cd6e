WITH lines AS (SELECT cart_date, category FROM {{order_items}} WHERE cart_date IS NOT NULL),
pairs AS (
  SELECT unnest((SELECT list(DISTINCT cart_date) FROM lines)) AS cart_date, category
  FROM (SELECT DISTINCT category FROM lines)),
grid AS (
  SELECT cart_date, category, count(*) - 1 AS line_count
  FROM (FROM pairs UNION ALL FROM lines)
  GROUP BY ALL),
compared AS (
  SELECT *, CASE WHEN count(*) OVER w = 14 THEN avg(line_count) OVER w END AS baseline_mean,
         CASE WHEN count(*) OVER w = 14 THEN stddev_samp(line_count) OVER w END AS baseline_stddev
  FROM grid
  WINDOW w AS (PARTITION BY category ORDER BY cart_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(abs(line_count - baseline_mean) > 3 * baseline_stddev + 1e-9, false)
            AS is_anomaly
FROM compared
