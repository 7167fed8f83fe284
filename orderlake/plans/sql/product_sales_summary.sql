WITH dim AS (
  SELECT product_id, max(product_name) AS product_name, max(category) AS category
  FROM {{silver}} GROUP BY product_id
), t AS (
  SELECT product_id, count(*) AS n_orders, CAST(sum(quantity) AS BIGINT) AS total_units,
         CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue
  FROM {{facts}} GROUP BY product_id
)
SELECT dim.product_id, dim.product_name, dim.category, coalesce(t.n_orders, 0) AS n_orders,
       t.total_units, t.total_revenue
FROM dim LEFT JOIN t ON dim.product_id IS NOT DISTINCT FROM t.product_id
