SELECT *, favorite_category AS actual_category
FROM {{parsed_replies}} JOIN {{user_features}} USING (user_id)
QUALIFY reply_id = max(reply_id) OVER (PARTITION BY user_id)
