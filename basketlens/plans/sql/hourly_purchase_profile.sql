SELECT CAST(hour(purchase_date) AS INTEGER) AS hour, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending, (SUM(ROUND(price * 100)::BIGINT) / 100.0) / COUNT(price) AS avg_price
FROM purchase_events WHERE purchase_date IS NOT NULL GROUP BY 1
