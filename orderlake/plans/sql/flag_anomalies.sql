WITH e AS (
  SELECT DISTINCT ON (event_id, ingestion_timestamp) event_id, ingestion_timestamp,
    coalesce(rating, 3) AS rating, lower(coalesce(review_text, '')) AS t
  FROM raw_orders
)
SELECT event_id, ingestion_timestamp,
  CASE WHEN contains(t, 'suspicious') OR contains(t, 'refund') OR (rating = 1 AND contains(t, 'stopped working'))
       THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS anomaly_flag,
  CASE WHEN contains(t, 'suspicious') OR contains(t, 'refund') OR (rating = 1 AND contains(t, 'stopped working'))
       THEN 'High risk refund demand or transaction flag' ELSE 'Standard transaction pattern' END AS anomaly_reason
FROM e
