WITH d AS (SELECT CAST(purchase_date AS DATE) AS purchase_day, product_category, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending
  FROM purchase_events WHERE purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT *, purchases / SUM(purchases) OVER (PARTITION BY product_category) AS share FROM d
