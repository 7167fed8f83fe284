SELECT message_id, min(publish_time) AS publish_time, count(*) AS n_deliveries,
  min(received_at) AS first_received, max(received_at) AS last_received,
  (epoch_us(min(received_at)) - epoch_us(min(publish_time))) / 1000000.0 AS first_lag_seconds
FROM order_messages GROUP BY message_id
