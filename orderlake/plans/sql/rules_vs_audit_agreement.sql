WITH latest AS (
  SELECT event_id, coalesce(rating, 3) AS rating, lower(coalesce(review_text, '')) AS t
  FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC) = 1
), scored AS (
  SELECT event_id,
    CASE WHEN rating >= 4 OR contains(t, 'amazing') OR contains(t, 'exceeded') OR contains(t, 'fantastic') THEN 'POSITIVE'
         WHEN rating <= 2 OR contains(t, 'terrible') OR contains(t, 'damaged') OR contains(t, 'disappointed') THEN 'NEGATIVE'
         ELSE 'NEUTRAL' END AS ai_sentiment,
    CASE WHEN contains(t, 'suspicious') OR contains(t, 'refund') OR (rating = 1 AND contains(t, 'stopped working'))
         THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS anomaly_flag
  FROM latest
), m AS (
  SELECT a.sentiment_label, a.risk_label, s.ai_sentiment, s.anomaly_flag
  FROM review_audits a JOIN scored s USING (event_id)
)
SELECT 'sentiment' AS label_kind, sentiment_label AS human_label, ai_sentiment AS rule_label, count(*) AS n_audits
FROM m GROUP BY ALL
UNION ALL
SELECT 'risk', risk_label, anomaly_flag, count(*) FROM m GROUP BY ALL
