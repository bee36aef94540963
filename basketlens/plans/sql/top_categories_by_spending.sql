SELECT product_category, cents / 100.0 AS total_spending FROM
(SELECT product_category, SUM(ROUND(price * 100)::BIGINT) AS cents FROM purchase_events GROUP BY 1)
ORDER BY cents DESC NULLS LAST, product_category ASC NULLS LAST LIMIT 10
