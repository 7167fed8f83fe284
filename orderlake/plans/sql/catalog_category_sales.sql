SELECT f.order_date, p.category AS catalog_category, count(*) AS n_orders,
  CAST(sum(f.quantity) AS BIGINT) AS total_units, CAST(sum(f.total_amount) AS DECIMAL(38,9)) AS total_revenue
FROM {{facts}} f LEFT JOIN product_catalog p ON p.product_id = f.product_id
GROUP BY f.order_date, p.category
