SELECT * EXCLUDE (predictions, reply),
       CASE WHEN json_type(reply, '$.class') = 'VARCHAR' THEN reply ->> '$.class' END
         AS predicted_category,
       try_cast(reply -> '$.probability' AS MAP(VARCHAR, JSON)) AS probability,
       round(try_cast(probability[predicted_category]::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE
         AS prediction_confidence
FROM (SELECT *, CASE WHEN json_valid(predictions) THEN predictions END AS reply FROM model_replies)
