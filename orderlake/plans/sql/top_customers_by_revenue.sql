WITH c AS (
  SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue, count(*) AS n_orders
  FROM {{facts}} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS BIGINT) AS rank,
       customer_id, revenue, n_orders
FROM c WHERE revenue IS NOT NULL
QUALIFY rank <= 100
