SELECT event_id, order_id, customer_id, product_id,
  upper(trim(product_name, {{ws}})) AS product_name,
  upper(trim(category, {{ws}})) AS category,
  CASE WHEN isnan(unit_price) OR isinf(unit_price) THEN NULL ELSE CAST(unit_price AS DECIMAL(38,9)) END AS unit_price,
  quantity,
  CASE WHEN isnan(total_amount) OR isinf(total_amount) THEN NULL ELSE CAST(total_amount AS DECIMAL(38,9)) END AS total_amount,
  rating,
  trim(review_text, {{ws}}) AS review_text,
  trim(customer_city, {{ws}}) AS customer_city,
  upper(trim(payment_method, {{ws}})) AS payment_method,
  event_timestamp,
  CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date,
  ingestion_timestamp,
  ingestion_source
FROM raw_orders
