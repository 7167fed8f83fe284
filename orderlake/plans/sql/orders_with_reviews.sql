SELECT f.*, s.ai_sentiment, s.ai_confidence_score, s.anomaly_flag, s.anomaly_reason, s.model_version
FROM {{facts}} f LEFT JOIN {{capped}} s ON f.order_id = s.order_id
