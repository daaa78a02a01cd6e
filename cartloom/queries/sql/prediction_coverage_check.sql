SELECT model_version, scored_at::DATE AS scored_day, count(*) AS replies,
       count(predicted_category) AS with_class,
       count(DISTINCT user_id) FILTER (predicted_category IS NOT NULL) AS users_covered,
       count(predicted_category) > 0 AS passed
FROM {{parsed_replies}}
GROUP BY ALL
