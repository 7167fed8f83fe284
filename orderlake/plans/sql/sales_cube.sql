SELECT
  concat_ws(',',
    CASE WHEN grouping(order_date) = 0 THEN 'order_date' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(customer_city) = 0 THEN 'customer_city' END, CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END
  ) AS level,
  order_date, category, customer_city, payment_method,
  count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers, CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue
FROM {{facts}}
GROUP BY CUBE (order_date, category, customer_city, payment_method)
