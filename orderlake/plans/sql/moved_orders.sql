WITH d AS (
  SELECT order_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d
  FROM raw_orders WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
), spans AS (
  SELECT order_id, count(DISTINCT d) AS n_dates, min(d) AS first_date, max(d) AS last_date
  FROM d GROUP BY order_id HAVING count(DISTINCT d) >= 2
)
SELECT spans.*, s.order_date AS current_date_kept
FROM spans LEFT JOIN {{silver}} s ON s.order_id = spans.order_id
