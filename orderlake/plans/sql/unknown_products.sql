SELECT f.product_id, count(*) AS n_orders, CAST(sum(f.total_amount) AS DECIMAL(38,9)) AS revenue
FROM {{facts}} f
WHERE f.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = f.product_id)
GROUP BY f.product_id
