WITH stamp AS (
  SELECT max(ingestion_timestamp) + INTERVAL 15 MINUTE AS load_time FROM raw_orders
), payloads AS (
  SELECT received_at, delivery_attempt > min(delivery_attempt) OVER (PARTITION BY message_id) AS again,
    try(decode(data)) AS line
  FROM order_messages
), records AS (
  SELECT 'raw_orders' AS source, ingestion_timestamp AS received, NULL AS outcome,
    order_id, event_id, event_timestamp, ingestion_timestamp
  FROM raw_orders
  UNION ALL
  SELECT 'event_lines', file_time, CASE WHEN blank THEN 'blank' WHEN reason IS NOT NULL THEN 'invalid' END,
    order_id, event_id, event_timestamp, load_time
  FROM {{parsed_lines}}, stamp
  UNION ALL
  SELECT 'order_messages', received_at,
    CASE WHEN blank OR reason IS NOT NULL OR line IS NULL THEN 'invalid' WHEN again THEN 'redelivered' END,
    order_id, event_id, event_timestamp, load_time
  FROM {{parsed_of:payloads}}, stamp
), judged AS (
  SELECT source, received, order_id, event_id, event_timestamp, ingestion_timestamp,
    CASE WHEN outcome IS NOT NULL THEN outcome WHEN order_id IS NULL OR event_timestamp IS NULL THEN 'incomplete' END AS outcome
  FROM records
), ranked AS (
  SELECT *, rank() OVER (
    PARTITION BY order_id, outcome ORDER BY ingestion_timestamp DESC, event_timestamp DESC, event_id DESC) AS place
  FROM judged
)
SELECT source, CAST(received AT TIME ZONE 'UTC' AS DATE) AS received_on,
  CASE WHEN outcome IS NOT NULL THEN outcome WHEN place = 1 THEN 'current' ELSE 'superseded' END AS outcome,
  count(*) AS n_records
FROM ranked GROUP BY 1, 2, 3
