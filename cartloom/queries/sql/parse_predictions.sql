SELECT reply_id, user_id, predicted_category, prediction_confidence FROM {{parsed_replies}}
