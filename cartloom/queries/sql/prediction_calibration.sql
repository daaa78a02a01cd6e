WITH last_replies AS (
  SELECT * FROM {{parsed_replies}}
  QUALIFY reply_id = max(reply_id) OVER (PARTITION BY model_version, user_id))
SELECT model_version,
       least(round(prediction_confidence * 1000)::INT // 100, 9) / 10 AS confidence_from,
       count(*) AS user_count, avg(prediction_confidence) AS mean_confidence,
       avg((predicted_category = favorite_category)::INT) AS accuracy
FROM last_replies JOIN {{user_features}} USING (user_id)
WHERE favorite_category IS NOT NULL AND prediction_confidence BETWEEN 0 AND 1
GROUP BY ALL
