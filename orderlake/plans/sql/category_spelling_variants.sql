SELECT category AS category_raw, upper(trim(category, {{ws}})) AS category, count(*) AS n_rows
FROM raw_orders WHERE category IS NOT NULL GROUP BY category
