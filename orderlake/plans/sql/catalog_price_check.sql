SELECT p.product_id, p.list_price,
  count(f.order_id) AS n_orders,
  min(f.unit_price) AS min_unit_price,
  max(f.unit_price) AS max_unit_price,
  count(*) FILTER (WHERE f.unit_price > CAST(p.list_price AS DECIMAL(38,9))) AS n_above_list
FROM product_catalog p LEFT JOIN {{facts}} f ON f.product_id = p.product_id
GROUP BY p.product_id, p.list_price
