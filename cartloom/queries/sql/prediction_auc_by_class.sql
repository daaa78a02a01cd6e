-- The Mann-Whitney statistic, from the positives' mean ranks among all users.
WITH users AS (
  SELECT actual_category, probability FROM {{last_predictions}}
  WHERE actual_category IS NOT NULL AND predicted_category IS NOT NULL),
scores AS (
  SELECT category, category = actual_category AS positive,
         coalesce(try_cast(probability[category]::VARCHAR AS DOUBLE), 0) AS score
  FROM (SELECT *, unnest((SELECT list(DISTINCT actual_category) FROM users)) AS category
        FROM users)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY score)
              + (count(*) OVER (PARTITION BY category, score) - 1) / 2 AS mean_rank
  FROM scores)
SELECT category, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
         / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY category
