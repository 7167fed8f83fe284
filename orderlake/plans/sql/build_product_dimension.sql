-- avg_unit_price: exact mean rounded half away from zero to 9 places,
-- computed on integer nano-units so no double rounding can occur.
WITH g AS (
  SELECT product_id,
    max(product_name) AS product_name,
    max(category) AS category,
    sum(CAST(unit_price * 1000000000 AS HUGEINT)) AS s,
    count(unit_price) AS n,
    min(event_timestamp) AS first_seen_timestamp,
    max(event_timestamp) AS last_updated_timestamp
  FROM {{silver}}
  GROUP BY product_id
)
SELECT product_id, product_name, category,
  CASE WHEN n > 0 THEN
    CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(9,9))
  END :: DECIMAL(38,9) AS avg_unit_price,
  first_seen_timestamp, last_updated_timestamp
FROM g
