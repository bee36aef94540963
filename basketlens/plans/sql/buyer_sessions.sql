WITH v AS (SELECT ip_address, purchase_date, price FROM purchase_events
  WHERE regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') AND purchase_date IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(purchase_date) OVER w IS NULL OR purchase_date - lag(purchase_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM v WINDOW w AS (PARTITION BY ip_address ORDER BY purchase_date)),
s AS (SELECT *, SUM(new_s) OVER (PARTITION BY ip_address ORDER BY purchase_date, new_s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip_address, MIN(purchase_date) AS session_start, MAX(purchase_date) AS session_end, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending
FROM s GROUP BY ip_address, sid
