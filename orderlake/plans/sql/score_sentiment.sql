WITH e AS (
  SELECT DISTINCT ON (event_id, ingestion_timestamp) event_id, ingestion_timestamp,
    coalesce(rating, 3) AS rating, lower(coalesce(review_text, '')) AS t
  FROM raw_orders
)
SELECT event_id, ingestion_timestamp, rating,
  CASE WHEN rating >= 4 OR contains(t, 'amazing') OR contains(t, 'exceeded') OR contains(t, 'fantastic') THEN 'POSITIVE'
       WHEN rating <= 2 OR contains(t, 'terrible') OR contains(t, 'damaged') OR contains(t, 'disappointed') THEN 'NEGATIVE'
       ELSE 'NEUTRAL' END AS ai_sentiment,
  CASE WHEN rating >= 4 OR contains(t, 'amazing') OR contains(t, 'exceeded') OR contains(t, 'fantastic') THEN 0.95
       WHEN rating <= 2 OR contains(t, 'terrible') OR contains(t, 'damaged') OR contains(t, 'disappointed') THEN 0.92
       ELSE 0.80 END :: DOUBLE AS ai_confidence_score
FROM e
