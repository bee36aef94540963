WITH c AS (SELECT product_name, product_category, COUNT(*) AS purchases FROM purchase_events
  WHERE product_name IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY product_name) AS categories FROM c)
SELECT * FROM k WHERE categories >= 2
