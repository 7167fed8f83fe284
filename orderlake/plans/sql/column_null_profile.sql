WITH a AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
    count(*) FILTER (WHERE trim(event_id, {{ws}}) = '') AS blank_event_id,
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE trim(order_id, {{ws}}) = '') AS blank_order_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) FILTER (WHERE trim(customer_id, {{ws}}) = '') AS blank_customer_id,
    count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
    count(*) FILTER (WHERE trim(product_id, {{ws}}) = '') AS blank_product_id,
    count(*) FILTER (WHERE product_name IS NULL) AS null_product_name,
    count(*) FILTER (WHERE trim(product_name, {{ws}}) = '') AS blank_product_name,
    count(*) FILTER (WHERE category IS NULL) AS null_category,
    count(*) FILTER (WHERE trim(category, {{ws}}) = '') AS blank_category,
    count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
    CAST(NULL AS BIGINT) AS blank_unit_price,
    count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
    CAST(NULL AS BIGINT) AS blank_quantity,
    count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount,
    CAST(NULL AS BIGINT) AS blank_total_amount,
    count(*) FILTER (WHERE rating IS NULL) AS null_rating,
    CAST(NULL AS BIGINT) AS blank_rating,
    count(*) FILTER (WHERE review_text IS NULL) AS null_review_text,
    count(*) FILTER (WHERE trim(review_text, {{ws}}) = '') AS blank_review_text,
    count(*) FILTER (WHERE customer_city IS NULL) AS null_customer_city,
    count(*) FILTER (WHERE trim(customer_city, {{ws}}) = '') AS blank_customer_city,
    count(*) FILTER (WHERE payment_method IS NULL) AS null_payment_method,
    count(*) FILTER (WHERE trim(payment_method, {{ws}}) = '') AS blank_payment_method,
    count(*) FILTER (WHERE event_timestamp IS NULL) AS null_event_timestamp,
    CAST(NULL AS BIGINT) AS blank_event_timestamp,
    count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_ingestion_timestamp,
    CAST(NULL AS BIGINT) AS blank_ingestion_timestamp,
    count(*) FILTER (WHERE ingestion_source IS NULL) AS null_ingestion_source,
    count(*) FILTER (WHERE trim(ingestion_source, {{ws}}) = '') AS blank_ingestion_source
  FROM raw_orders
)
SELECT 'event_id' AS column_name, n_rows, null_event_id AS n_null, blank_event_id AS n_blank FROM a
UNION ALL SELECT 'order_id' AS column_name, n_rows, null_order_id AS n_null, blank_order_id AS n_blank FROM a
UNION ALL SELECT 'customer_id' AS column_name, n_rows, null_customer_id AS n_null, blank_customer_id AS n_blank FROM a
UNION ALL SELECT 'product_id' AS column_name, n_rows, null_product_id AS n_null, blank_product_id AS n_blank FROM a
UNION ALL SELECT 'product_name' AS column_name, n_rows, null_product_name AS n_null, blank_product_name AS n_blank FROM a
UNION ALL SELECT 'category' AS column_name, n_rows, null_category AS n_null, blank_category AS n_blank FROM a
UNION ALL SELECT 'unit_price' AS column_name, n_rows, null_unit_price AS n_null, blank_unit_price AS n_blank FROM a
UNION ALL SELECT 'quantity' AS column_name, n_rows, null_quantity AS n_null, blank_quantity AS n_blank FROM a
UNION ALL SELECT 'total_amount' AS column_name, n_rows, null_total_amount AS n_null, blank_total_amount AS n_blank FROM a
UNION ALL SELECT 'rating' AS column_name, n_rows, null_rating AS n_null, blank_rating AS n_blank FROM a
UNION ALL SELECT 'review_text' AS column_name, n_rows, null_review_text AS n_null, blank_review_text AS n_blank FROM a
UNION ALL SELECT 'customer_city' AS column_name, n_rows, null_customer_city AS n_null, blank_customer_city AS n_blank FROM a
UNION ALL SELECT 'payment_method' AS column_name, n_rows, null_payment_method AS n_null, blank_payment_method AS n_blank FROM a
UNION ALL SELECT 'event_timestamp' AS column_name, n_rows, null_event_timestamp AS n_null, blank_event_timestamp AS n_blank FROM a
UNION ALL SELECT 'ingestion_timestamp' AS column_name, n_rows, null_ingestion_timestamp AS n_null, blank_ingestion_timestamp AS n_blank FROM a
UNION ALL SELECT 'ingestion_source' AS column_name, n_rows, null_ingestion_source AS n_null, blank_ingestion_source AS n_blank FROM a
