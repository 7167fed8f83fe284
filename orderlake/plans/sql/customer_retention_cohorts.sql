WITH weeks AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week
  FROM {{facts}} f WHERE customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS weeks_since, cohort_size, count(*) AS n_active,
  CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM weeks JOIN firsts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
