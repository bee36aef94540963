WITH t AS (SELECT ip_address, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) AS cents FROM purchase_events WHERE ip_address <> '' GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS row_num, COALESCE(SUM(cents) OVER w, 0) AS so_far, SUM(cents) OVER () AS total FROM t
      WINDOW w AS (ORDER BY cents DESC NULLS LAST, ip_address))
SELECT ip_address, purchases, cents / 100.0 AS spending, row_num, so_far / NULLIF(total, 0) AS cumulative_share FROM r
