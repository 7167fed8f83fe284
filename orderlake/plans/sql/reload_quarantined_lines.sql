-- Invalid lines that are valid once numbers written as text are read as numbers,
-- loaded two load intervals after the newest load.
WITH mended AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line,
      '"(quantity|rating)"\s*:\s*"\s*(-?(0|[1-9][0-9]*))\s*"', '"\1": \2', 'g'),
      '"(unit_price|total_amount)"\s*:\s*"\s*(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*"', '"\1": \2', 'g') AS line
  FROM {{parsed_lines}} WHERE NOT blank AND reason IS NOT NULL
)
SELECT file_name, line_no, event_id, order_id, customer_id, product_id, product_name, category, unit_price, quantity,
  total_amount, rating, review_text, customer_city, payment_method, event_timestamp,
  (SELECT max(ingestion_timestamp) + INTERVAL 30 MINUTE FROM raw_orders) AS ingestion_timestamp, ingestion_source
FROM {{parsed_of:mended}} WHERE reason IS NULL
