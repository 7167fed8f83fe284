WITH d AS (
  SELECT order_date, total_amount,
    ingestion_timestamp >= timezone('UTC', CAST(order_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late
  FROM {{silver}}
), g AS (
  SELECT order_date, count(*) AS n_orders, count(*) FILTER (WHERE late) AS n_late_orders,
    CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue,
    CAST(sum(total_amount) FILTER (WHERE late) AS DECIMAL(38,9)) AS late_revenue
  FROM d GROUP BY order_date
)
SELECT *, CASE WHEN total_revenue <> 0 THEN CAST(coalesce(late_revenue, 0) AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
  AS late_revenue_share
FROM g
