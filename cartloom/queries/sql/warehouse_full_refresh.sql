SELECT 'stg_products' AS table_name, 'staging' AS layer, count(*) AS row_count,
       fsum(price) AS control_total
FROM {{stage_products}}
UNION ALL SELECT 'stg_users', 'staging', count(*), sum(street_number) FROM {{stage_users}}
UNION ALL SELECT 'stg_carts', 'staging', count(*), sum(quantity) FROM {{stage_carts}}
UNION ALL SELECT 'order_items', 'business', count(*), fsum(revenue) FROM {{order_items}}
UNION ALL SELECT 'user_purchase_summary', 'business', count(*), fsum(total_spend)
          FROM {{user_purchase_summary}}
UNION ALL SELECT 'revenue_by_category', 'business', count(*), fsum(total_revenue)
          FROM {{revenue_by_category}}
UNION ALL SELECT 'user_features', 'ml', count(*), fsum(total_spend) FROM {{user_features}}
