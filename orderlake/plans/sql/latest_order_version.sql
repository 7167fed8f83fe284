SELECT * FROM raw_orders
WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id ORDER BY ingestion_timestamp DESC, event_timestamp DESC, event_id DESC) = 1
