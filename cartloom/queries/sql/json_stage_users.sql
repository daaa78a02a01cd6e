WITH raw_users AS {{users_in_files}}
SELECT * FROM {{stage_users}}
