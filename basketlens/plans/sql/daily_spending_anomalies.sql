WITH d AS (SELECT product_category, CAST(purchase_date AS DATE) AS purchase_day, COUNT(*) AS purchases
  FROM purchase_events WHERE purchase_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, COUNT(*) OVER w AS n, SUM(purchases) OVER w AS s1, SUM(CAST(purchases AS HUGEINT) * purchases) OVER w AS s2 FROM d
  WINDOW w AS (PARTITION BY product_category)),
z AS (SELECT *, s1 / n AS mean, CASE WHEN n > 1 THEN sqrt(CAST(CAST(n AS HUGEINT) * s2 - CAST(s1 AS HUGEINT) * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE))) END AS sd FROM s)
SELECT purchase_day, product_category, purchases, mean, (purchases - mean) / sd AS z FROM z WHERE sd > 0 AND abs((purchases - mean) / sd) > 3
