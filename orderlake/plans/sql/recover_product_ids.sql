WITH lost AS (
  SELECT order_id, product_id, product_name FROM {{silver}}
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog)
), near AS (
  SELECT n.product_name, c.product_id, levenshtein(n.product_name, upper(trim(c.product_name, {{ws}}))) AS edits
  FROM (SELECT DISTINCT product_name FROM lost WHERE product_name IS NOT NULL) n CROSS JOIN product_catalog c
), best AS (
  SELECT product_name, min(product_id) AS product_id, min(edits) AS edits FROM (
    SELECT *, min(edits) OVER (PARTITION BY product_name) AS least FROM near
  ) WHERE edits = least AND edits <= 2 GROUP BY product_name HAVING count(*) = 1
)
SELECT l.order_id, l.product_id, l.product_name, b.product_id AS matched_product_id, CAST(b.edits AS BIGINT) AS edits
FROM lost l LEFT JOIN best b USING (product_name)
