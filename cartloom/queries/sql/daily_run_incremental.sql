SELECT * FROM {{daily_run}}
