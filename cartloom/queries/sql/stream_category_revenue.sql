SELECT * FROM {{revenue_by_category}}
