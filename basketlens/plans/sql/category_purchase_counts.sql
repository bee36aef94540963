SELECT product_category, COUNT(*) AS purchases, COUNT(product_name) AS named_purchases FROM purchase_events GROUP BY product_category
