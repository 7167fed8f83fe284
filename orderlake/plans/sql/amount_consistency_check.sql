SELECT order_id, unit_price, quantity, total_amount,
       CAST(round(unit_price * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(38,9)) AS expected_amount
FROM {{facts}}
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> round(unit_price * CAST(quantity AS DECIMAL(18,0)), 2)
