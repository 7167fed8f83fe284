SELECT order_id,
  count(*) AS n_rows,
  count(DISTINCT event_id) AS n_events,
  count(DISTINCT ingestion_timestamp) AS n_loads,
  count(DISTINCT customer_id) AS n_customers,
  min(ingestion_timestamp) AS first_ingested,
  max(ingestion_timestamp) AS last_ingested
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
