SELECT product_category, product_name, count(*) AS purchases_count
FROM purchase_events WHERE product_name IS NOT NULL GROUP BY ALL
