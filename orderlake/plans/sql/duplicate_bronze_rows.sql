SELECT event_id, ingestion_timestamp, count(*) AS copies
FROM raw_orders
GROUP BY event_id, order_id, customer_id, product_id, product_name, category, unit_price, quantity, total_amount, rating, review_text, customer_city, payment_method, event_timestamp, ingestion_timestamp, ingestion_source
HAVING count(*) > 1
