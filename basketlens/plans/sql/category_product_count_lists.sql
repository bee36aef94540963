WITH c AS (SELECT product_category, product_name, COUNT(*) AS n FROM purchase_events WHERE product_name IS NOT NULL GROUP BY 1, 2)
SELECT product_category, COUNT(*) AS products, string_agg(product_name || ':' || CAST(n AS VARCHAR), ',' ORDER BY product_name COLLATE C) AS product_counts
FROM c GROUP BY product_category
