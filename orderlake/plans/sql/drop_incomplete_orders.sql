SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
