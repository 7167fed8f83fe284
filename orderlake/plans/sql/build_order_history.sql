WITH loads AS (
  SELECT DISTINCT order_id, ingestion_timestamp AS t FROM raw_orders
  WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
), states AS (
  SELECT s.* FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY r.order_id, r.ingestion_timestamp ORDER BY r.event_timestamp DESC, r.event_id DESC) AS place
    FROM raw_orders r JOIN loads l ON l.order_id = r.order_id AND l.t = r.ingestion_timestamp
    WHERE r.event_timestamp IS NOT NULL) s
  WHERE place = 1
), cleaned AS (
  SELECT order_id, ingestion_timestamp AS t, event_id, customer_id, product_id,
    upper(trim(product_name, {{ws}})) AS product_name, upper(trim(category, {{ws}})) AS category,
    CASE WHEN isnan(unit_price) OR isinf(unit_price) THEN NULL ELSE CAST(unit_price AS DECIMAL(38,9)) END AS unit_price,
    quantity,
    CASE WHEN isnan(total_amount) OR isinf(total_amount) THEN NULL ELSE CAST(total_amount AS DECIMAL(38,9)) END AS total_amount,
    rating, trim(review_text, {{ws}}) AS review_text, trim(customer_city, {{ws}}) AS customer_city,
    upper(trim(payment_method, {{ws}})) AS payment_method, event_timestamp,
    CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date, ingestion_source
  FROM states
), opened AS (
  SELECT *, row_number() OVER w AS n,
    hash(event_id, customer_id, product_id, product_name, category, unit_price, quantity, total_amount, rating,
         review_text, customer_city, payment_method, event_timestamp, ingestion_source) AS h
  FROM cleaned WINDOW w AS (PARTITION BY order_id ORDER BY t)
), kept AS (
  SELECT * FROM opened QUALIFY n = 1 OR h <> lag(h) OVER (PARTITION BY order_id ORDER BY t)
)
SELECT order_id, t AS valid_from, lead(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_to,
  event_id, customer_id, product_id, product_name, category, unit_price, quantity, total_amount, rating,
  review_text, customer_city, payment_method, event_timestamp, order_date, ingestion_source
FROM kept
