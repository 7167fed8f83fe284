WITH p AS (SELECT DISTINCT event_id, ingestion_timestamp FROM raw_orders),
f AS (SELECT event_id, min(ingestion_timestamp) AS first_load FROM p GROUP BY event_id)
SELECT p.ingestion_timestamp, count(*) AS n_events,
  count(*) FILTER (WHERE p.ingestion_timestamp > f.first_load) AS n_seen_before,
  count(*) FILTER (WHERE p.ingestion_timestamp > f.first_load) / count(*) AS replay_share
FROM p JOIN f USING (event_id) GROUP BY p.ingestion_timestamp
