SELECT event_id, count(*) AS n_audits,
  count(DISTINCT sentiment_label) AS n_sentiment_labels,
  count(DISTINCT risk_label) AS n_risk_labels
FROM review_audits GROUP BY event_id
HAVING count(*) >= 2 AND (count(DISTINCT sentiment_label) > 1 OR count(DISTINCT risk_label) > 1)
