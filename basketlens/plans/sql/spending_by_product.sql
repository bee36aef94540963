SELECT product_category, product_name, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending, (SUM(ROUND(price * 100)::BIGINT) / 100.0) / COUNT(price) AS avg_price FROM purchase_events GROUP BY product_category, product_name
