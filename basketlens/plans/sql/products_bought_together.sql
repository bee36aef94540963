WITH baskets AS (SELECT DISTINCT ip_address, product_name FROM purchase_events WHERE product_name IS NOT NULL
  AND regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')),
n AS (SELECT product_name, COUNT(*) AS buyers FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS buyers
  FROM baskets a JOIN baskets b ON a.ip_address = b.ip_address AND a.product_name < b.product_name GROUP BY 1, 2)
SELECT product_a, product_b, pairs.buyers, x.buyers AS buyers_a, y.buyers AS buyers_b,
  pairs.buyers::DOUBLE * (SELECT COUNT(DISTINCT ip_address) FROM baskets) / (x.buyers::DOUBLE * y.buyers) AS lift
FROM pairs JOIN n x ON x.product_name = product_a JOIN n y ON y.product_name = product_b
