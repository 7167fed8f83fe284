WITH latest AS (
  SELECT event_id, event_timestamp FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC) = 1
), first_load AS (
  SELECT event_id, min(ingestion_timestamp) AS first_ingested FROM raw_orders GROUP BY event_id
), d AS (
  SELECT CAST(l.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
         (epoch_us(f.first_ingested) - epoch_us(l.event_timestamp)) / 1000000.0 AS delay
  FROM latest l JOIN first_load f USING (event_id)
  WHERE l.event_timestamp IS NOT NULL
)
SELECT event_date, count(*) AS n_events,
  count(*) FILTER (WHERE delay > 3600) AS n_late,
  count(*) FILTER (WHERE delay < 0) AS n_ahead,
  CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY event_date
