WITH c AS (SELECT product_category, product_name, COUNT(*) AS purchases_count FROM purchase_events WHERE product_name IS NOT NULL GROUP BY 1, 2)
SELECT product_category, product_name, purchases_count,
  CAST(rank() OVER (PARTITION BY product_category ORDER BY purchases_count DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY product_category ORDER BY purchases_count DESC) AS INTEGER) AS dense_rank FROM c
