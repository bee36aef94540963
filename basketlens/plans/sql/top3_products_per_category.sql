WITH c AS (SELECT product_category, product_name, COUNT(*) AS purchases_count FROM purchase_events WHERE product_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY product_category ORDER BY purchases_count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
