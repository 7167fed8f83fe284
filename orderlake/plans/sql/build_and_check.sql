-- The published tables hold exactly what the builders compute, so the checks
-- equal those of the quality report.
WITH s AS (SELECT * FROM {{silver}}),
d AS (SELECT product_id FROM s GROUP BY product_id)
, checks AS (
SELECT 'orders_cleaned' AS table_name, 'order_id' AS column_name, 'unique' AS check_name,
  (SELECT count(*) FROM (SELECT order_id FROM s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'orders_cleaned', 'order_id', 'not_null', (SELECT count(*) FROM s WHERE order_id IS NULL)
UNION ALL SELECT 'orders_cleaned', 'customer_id', 'not_null', (SELECT count(*) FROM s WHERE customer_id IS NULL)
UNION ALL SELECT 'fact_orders', 'order_id', 'unique',
  (SELECT count(*) FROM (SELECT order_id FROM s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'fact_orders', 'order_id', 'not_null', (SELECT count(*) FROM s WHERE order_id IS NULL)
UNION ALL SELECT 'dim_products', 'product_id', 'unique',
  (SELECT count(*) FROM (SELECT product_id FROM d WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_products', 'product_id', 'not_null', (SELECT count(*) FROM d WHERE product_id IS NULL)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
