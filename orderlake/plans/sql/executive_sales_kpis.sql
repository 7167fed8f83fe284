-- Revenue per customer: total_revenue / unique_customers rounded half away
-- from zero to 2 places, on integer nano-units.
SELECT *,
  CASE WHEN unique_customers > 0 AND total_revenue IS NOT NULL THEN
    CAST(sign(total_revenue) * ((200 * abs(CAST(total_revenue * 1000000000 AS HUGEINT)) + 1000000000 * unique_customers)
      // (2000000000 * unique_customers)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
  END :: DECIMAL(38,9) AS revenue_per_customer
FROM {{daily}}
