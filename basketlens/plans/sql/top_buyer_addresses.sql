SELECT ip_address, purchases, cents / 100.0 AS spending FROM
(SELECT ip_address, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) AS cents FROM purchase_events WHERE ip_address IS NOT NULL AND ip_address <> '' GROUP BY 1)
ORDER BY cents DESC NULLS LAST, ip_address LIMIT 10
