WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(network, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}/(3[0-2]|[12]?[0-9])') THEN TRY_CAST(split_part(network, '/', 2) AS INTEGER) END AS plen,
         CASE WHEN regexp_full_match(split_part(network, '/', 1), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) END AS addr
  FROM ip_networks),
blocks AS (
  SELECT *, addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) AS net FROM parsed WHERE plen IS NOT NULL),
usable AS (
  SELECT *, net + 1 AS lo, net + (CAST(1 AS BIGINT) << (32 - plen)) - 2 AS hi FROM blocks WHERE plen <= 30), p AS (SELECT *, row_number() OVER () AS rid, CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS ipn FROM purchase_events),
bestb AS (
  SELECT p.rid, u.geoname_id, u.registered_country_geoname_id, u.is_anonymous_proxy, u.is_satellite_provider
  FROM p JOIN usable u ON p.ipn BETWEEN u.lo AND u.hi
  QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY u.plen DESC, u.geoname_id ASC NULLS LAST,
     u.registered_country_geoname_id, u.is_anonymous_proxy, u.is_satellite_provider) = 1)
SELECT c.continent_code, MIN(c.continent_name) AS continent_name, COUNT(*) AS purchases, SUM(ROUND(p.price * 100)::BIGINT) / 100.0 AS spending
FROM p JOIN bestb b ON p.rid = b.rid JOIN geo_countries c ON b.geoname_id = c.geoname_id GROUP BY 1
