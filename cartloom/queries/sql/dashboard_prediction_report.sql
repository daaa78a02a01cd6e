SELECT user_id, actual_category, predicted_category, prediction_confidence, total_spend,
       total_orders
FROM {{last_predictions}}
ORDER BY prediction_confidence DESC NULLS FIRST, user_id
