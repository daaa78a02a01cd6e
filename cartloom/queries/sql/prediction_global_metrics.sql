WITH kept AS (
  SELECT model_version, favorite_category AS actual, predicted_category AS predicted,
         try_cast(probability[favorite_category]::VARCHAR AS DOUBLE) AS chance
  FROM {{parsed_replies}} JOIN {{user_features}} USING (user_id)
  QUALIFY reply_id = max(reply_id) OVER (PARTITION BY model_version, user_id)
      AND actual IS NOT NULL AND predicted IS NOT NULL),
actuals AS (
  SELECT model_version, actual AS category, count(*) AS users,
         count(*) FILTER (actual = predicted) AS correct, sum(-ln(greatest(chance, 1e-15))) AS loss
  FROM kept
  GROUP BY ALL),
guesses AS (SELECT model_version, predicted AS category, count(*) AS guessed FROM kept GROUP BY ALL)
SELECT model_version, sum(users)::BIGINT AS user_count, sum(correct) / sum(users) AS accuracy,
       avg(2 * correct / (users + coalesce(guessed, 0))) AS macro_f1,
       sum(loss) / sum(users) AS log_loss
FROM actuals LEFT JOIN guesses USING (model_version, category)
GROUP BY model_version
