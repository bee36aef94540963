SELECT CAST(purchase_date AS DATE) AS purchase_day, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending,
  COUNT(DISTINCT product_name) AS products, COUNT(DISTINCT NULLIF(ip_address, '')) AS buyers
FROM purchase_events WHERE purchase_date IS NOT NULL GROUP BY 1
