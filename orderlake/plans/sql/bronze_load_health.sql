SELECT ingestion_timestamp,
  count(*) AS n_rows,
  count(DISTINCT event_id) AS n_events,
  count(DISTINCT order_id) AS n_orders,
  count(*) FILTER (WHERE order_id IS NULL) AS n_null_order_id,
  count(*) FILTER (WHERE event_timestamp IS NULL) AS n_null_event_time,
  min(event_timestamp) AS min_event_timestamp,
  max(event_timestamp) AS max_event_timestamp
FROM raw_orders GROUP BY ingestion_timestamp
