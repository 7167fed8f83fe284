SELECT f.order_date, f.category, f.payment_method, s.ai_sentiment, s.anomaly_flag,
  count(f.order_id) AS total_orders,
  CAST(sum(f.total_amount) AS DECIMAL(38,9)) AS total_revenue,
  avg(f.rating) AS avg_rating,
  avg(s.ai_confidence_score) AS avg_ai_confidence
FROM {{facts}} f LEFT JOIN {{scored}} s ON f.order_id = s.order_id
GROUP BY f.order_date, f.category, f.payment_method, s.ai_sentiment, s.anomaly_flag
