-- Row counts and revenue of the five rebuilt tables and of the two reports over them.
WITH revenue AS (SELECT count(*) AS n, CAST(sum(total_amount) AS DECIMAL(38,9)) AS total FROM {{silver}}),
scored AS (
  SELECT f.order_date, f.category, f.payment_method, s.ai_sentiment, s.anomaly_flag
  FROM {{facts}} f JOIN {{scored}} s USING (order_id) GROUP BY ALL
)
SELECT 'orders_cleaned' AS published_name, n AS n_rows, total AS total_revenue FROM revenue
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM (SELECT product_id FROM {{silver}} GROUP BY product_id)), NULL
UNION ALL SELECT 'fact_orders', n, total FROM revenue
UNION ALL SELECT 'agg_daily_sales', (SELECT count(*) FROM (SELECT order_date, category FROM {{silver}} GROUP BY ALL)), total FROM revenue
UNION ALL SELECT 'ai_enriched_reviews', n, NULL FROM revenue
UNION ALL SELECT 'vw_executive_sales_kpis', (SELECT count(*) FROM (SELECT order_date, category FROM {{silver}} GROUP BY ALL)), total FROM revenue
UNION ALL SELECT 'vw_customer_sentiment_breakdown', (SELECT count(*) FROM scored), total FROM revenue
