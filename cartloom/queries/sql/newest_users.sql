SELECT * EXCLUDE (loaded_at)
FROM {{user_versions}}
QUALIFY row_number() OVER (
  PARTITION BY user_id
  ORDER BY source_file DESC, email DESC, username DESC, first_name DESC, last_name DESC, phone DESC,
           city DESC, street DESC, street_number DESC, zipcode DESC, geo_lat DESC,
           geo_long DESC) = 1
