WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(network, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}/(3[0-2]|[12]?[0-9])') THEN TRY_CAST(split_part(network, '/', 2) AS INTEGER) END AS plen,
         CASE WHEN regexp_full_match(split_part(network, '/', 1), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) END AS addr
  FROM ip_networks),
blocks AS (
  SELECT *, addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) AS net FROM parsed WHERE plen IS NOT NULL),
usable AS (
  SELECT *, net + 1 AS lo, net + (CAST(1 AS BIGINT) << (32 - plen)) - 2 AS hi FROM blocks WHERE plen <= 30), named AS (SELECT geoname_id, country_name FROM geo_countries WHERE country_name IS NOT NULL AND country_name <> ''),
ranges AS (SELECT u.lo, u.hi, u.plen, c.country_name FROM usable u JOIN named c ON u.geoname_id = c.geoname_id),
p AS (SELECT *, row_number() OVER () AS rid, CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS ipn FROM purchase_events),
best AS (
  SELECT p.rid, r.country_name AS country FROM p JOIN ranges r ON p.ipn BETWEEN r.lo AND r.hi
  QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY r.plen DESC, r.country_name) = 1)
SELECT p.product_name, p.price, p.purchase_date, p.product_category, p.ip_address, p.year, p.month, p.day, best.country
FROM p LEFT JOIN best ON p.rid = best.rid
