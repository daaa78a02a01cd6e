SELECT actual_category, predicted_category, count(*) AS user_count
FROM {{last_predictions}}
WHERE actual_category IS NOT NULL AND predicted_category IS NOT NULL
GROUP BY ALL
