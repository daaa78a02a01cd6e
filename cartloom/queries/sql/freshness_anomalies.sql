WITH loads AS (SELECT DISTINCT entity, loaded_at, load_day FROM {{landed_records}}),
calendar AS (
  SELECT unnest(['products', 'users', 'carts']) AS entity, check_day
  FROM (SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE
                 AS check_day
        FROM loads))
SELECT c.entity, check_day, max(loaded_at) AS last_loaded_at,
       (epoch_us(check_day + 1) - epoch_us(max(loaded_at))) // 1000000 AS age_seconds,
       max(load_day) IS DISTINCT FROM check_day AS is_stale
FROM calendar c LEFT JOIN loads l ON l.entity = c.entity AND load_day <= check_day
GROUP BY c.entity, check_day
