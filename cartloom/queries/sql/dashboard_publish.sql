SELECT section, user_id, category, amount, total_orders, predicted_category, prediction_confidence
FROM (
  SELECT 'overview' AS section, total_revenue AS amount, total_orders FROM {{dashboard_overview}}
  UNION ALL BY NAME
  SELECT 'categories' AS section, category, total_revenue AS amount
  FROM {{dashboard_category_report}}
  UNION ALL BY NAME
  SELECT 'top_customers' AS section, user_id, favorite_category AS category, total_spend AS amount,
         total_orders
  FROM {{dashboard_top_customers}}
  UNION ALL BY NAME
  SELECT 'predictions' AS section, user_id, actual_category AS category, total_spend AS amount,
         total_orders, predicted_category, prediction_confidence
  FROM {{dashboard_prediction_report}})
