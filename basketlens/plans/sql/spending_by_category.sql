SELECT product_category, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending FROM purchase_events GROUP BY product_category
