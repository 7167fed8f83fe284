WITH bought AS (
  SELECT DISTINCT order_date, category, customer_id FROM {{facts}}
), seen AS (
  SELECT p.order_date AS period_end, p.category, b.customer_id,
    bool_or(b.order_date > p.order_date - 7) AS now, bool_or(b.order_date <= p.order_date - 7) AS before
  FROM (SELECT DISTINCT order_date, category FROM bought) p
  JOIN bought b ON b.category IS NOT DISTINCT FROM p.category AND b.order_date <= p.order_date AND b.order_date > p.order_date - 14
  GROUP BY ALL
)
SELECT period_end, category,
  count(customer_id) FILTER (now) AS active_customers,
  count(customer_id) FILTER (now AND NOT before) AS new_customers,
  count(customer_id) FILTER (now AND before) AS kept_customers,
  count(customer_id) FILTER (NOT now) AS lost_customers
FROM seen GROUP BY period_end, category
