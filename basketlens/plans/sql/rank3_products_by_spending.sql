WITH c AS (SELECT product_category, product_name, SUM(ROUND(price * 100)::BIGINT) AS cents FROM purchase_events GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY product_category ORDER BY cents DESC NULLS LAST) AS rk FROM c)
SELECT product_category, product_name, cents / 100.0 AS total_spending FROM r WHERE rk = 3
