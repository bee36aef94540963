WITH s AS (SELECT product_category, COUNT(*) AS priced, MIN(price) AS min_price, MAX(price) AS max_price,
  SUM(ROUND(price * 100)::BIGINT) AS s1, SUM(CAST(ROUND(price * 100)::BIGINT AS HUGEINT) * ROUND(price * 100)::BIGINT) AS s2 FROM purchase_events WHERE price IS NOT NULL GROUP BY 1)
SELECT product_category, priced, min_price, max_price, s1 / 100.0 / priced AS mean_price,
  CASE WHEN priced > 1 THEN sqrt(CAST(CAST(priced AS HUGEINT) * s2 - CAST(s1 AS HUGEINT) * s1 AS DOUBLE) / (CAST(priced AS DOUBLE) * CAST(priced - 1 AS DOUBLE)) / 10000.0) END AS stddev_price
FROM s
