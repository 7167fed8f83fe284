SELECT f.customer_id,
  count(*) AS n_orders,
  count(*) FILTER (WHERE s.anomaly_flag = 'SUSPICIOUS') AS n_suspicious,
  CAST(sum(f.total_amount) FILTER (WHERE s.anomaly_flag = 'SUSPICIOUS') AS DECIMAL(38,9)) AS suspicious_revenue
FROM {{facts}} f JOIN {{scored}} s ON f.order_id = s.order_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id
HAVING count(*) FILTER (WHERE s.anomaly_flag = 'SUSPICIOUS') > 0
