SELECT 'orders_cleaned' AS table_name, count(*) AS n_rows FROM {{silver}}
UNION ALL SELECT 'dim_products', count(*) FROM (SELECT DISTINCT product_id FROM {{silver}})
UNION ALL SELECT 'fact_orders', count(*) FROM {{facts}}
UNION ALL SELECT 'agg_daily_sales', count(*) FROM {{daily}}
UNION ALL SELECT 'ai_enriched_reviews', count(*) FROM {{scored}}
