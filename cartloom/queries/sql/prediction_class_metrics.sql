SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
       coalesce(correct / nullif(support, 0), 0) AS recall_score,
       2 * correct / (predicted + support) AS f1_score
FROM (
  SELECT category, sum(user_count * (actual_category = category)::INT)::BIGINT AS support,
         sum(user_count * (predicted_category = category)::INT)::BIGINT AS predicted,
         sum(user_count * (predicted_category = actual_category)::INT)::BIGINT AS correct
  FROM (SELECT *, unnest(list_distinct([actual_category, predicted_category])) AS category
        FROM {{prediction_confusion_matrix}})
  GROUP BY category)
