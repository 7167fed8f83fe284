SELECT order_id, customer_id, rating, review_text
FROM (SELECT * FROM {{parsed_lines}} WHERE NOT blank AND reason IS NULL)
