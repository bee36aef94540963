SELECT product_category, product_name, COUNT(*) AS purchases_count FROM purchase_events GROUP BY product_category, product_name
