SELECT c.order_date,
  count(*) AS n_orders,
  count(*) FILTER (WHERE s.ai_sentiment = 'POSITIVE') AS n_positive,
  count(*) FILTER (WHERE s.ai_sentiment = 'NEGATIVE') AS n_negative,
  count(*) FILTER (WHERE s.ai_sentiment = 'NEUTRAL') AS n_neutral,
  count(*) FILTER (WHERE s.anomaly_flag = 'SUSPICIOUS') AS n_suspicious,
  avg(s.ai_confidence_score) AS avg_confidence
FROM {{scored}} s JOIN {{silver}} c ON c.order_id = s.order_id
GROUP BY c.order_date
