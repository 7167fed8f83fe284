-- Loads of the last seven days (before the newest load) are the new ones.
WITH cut AS (SELECT max(ingestion_timestamp) - INTERVAL 7 DAY AS cutoff FROM raw_orders),
older AS (SELECT * FROM raw_orders WHERE ingestion_timestamp < (SELECT cutoff FROM cut)),
b AS (SELECT * FROM {{daily_of:older}}),
a AS (SELECT * FROM {{daily}})
SELECT coalesce(a.order_date, b.order_date) AS order_date,
  CASE WHEN a.order_date IS NOT NULL THEN a.category ELSE b.category END AS category,
  b.total_orders AS before_orders, a.total_orders AS after_orders,
  b.total_revenue AS before_revenue, a.total_revenue AS after_revenue
FROM b FULL OUTER JOIN a ON a.order_date = b.order_date AND a.category IS NOT DISTINCT FROM b.category
WHERE a.order_date IS NULL OR b.order_date IS NULL
   OR a.total_orders IS DISTINCT FROM b.total_orders
   OR a.unique_customers IS DISTINCT FROM b.unique_customers
   OR a.total_units_sold IS DISTINCT FROM b.total_units_sold
   OR a.total_revenue IS DISTINCT FROM b.total_revenue
   OR a.avg_order_value IS DISTINCT FROM b.avg_order_value
   OR a.avg_customer_rating IS DISTINCT FROM b.avg_customer_rating
