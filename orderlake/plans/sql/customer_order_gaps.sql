WITH gaps AS (
  SELECT customer_id,
    CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS BIGINT) AS gap_days
  FROM {{facts}} f WHERE customer_id IS NOT NULL
), counted AS (
  SELECT customer_id, gap_days, count(*) AS n_gaps FROM gaps WHERE gap_days IS NOT NULL GROUP BY customer_id, gap_days
)
SELECT customer_id, gap_days, n_gaps,
  CAST(sum(n_gaps) OVER (PARTITION BY customer_id ORDER BY gap_days) AS DOUBLE)
    / CAST(sum(n_gaps) OVER (PARTITION BY customer_id) AS DOUBLE) AS share_up_to
FROM counted
