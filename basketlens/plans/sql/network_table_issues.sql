WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(network, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}/(3[0-2]|[12]?[0-9])') THEN TRY_CAST(split_part(network, '/', 2) AS INTEGER) END AS plen,
         CASE WHEN regexp_full_match(split_part(network, '/', 1), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) END AS addr
  FROM ip_networks),
blocks AS (
  SELECT *, addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) AS net FROM parsed WHERE plen IS NOT NULL),
usable AS (
  SELECT *, net + 1 AS lo, net + (CAST(1 AS BIGINT) << (32 - plen)) - 2 AS hi FROM blocks WHERE plen <= 30),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY network, geoname_id, registered_country_geoname_id, represented_country_geoname_id, is_anonymous_proxy, is_satellite_provider) AS copies FROM parsed),
i AS (SELECT r.network, r.geoname_id, concat_ws(',',
  CASE WHEN r.plen IS NULL THEN 'malformed' END,
  CASE WHEN r.plen IS NOT NULL AND r.addr % (CAST(1 AS BIGINT) << (32 - r.plen)) <> 0 THEN 'host_bits' END,
  CASE WHEN r.copies > 1 THEN 'repeated' END,
  CASE WHEN r.geoname_id IS NULL THEN 'no_location' END,
  CASE WHEN r.geoname_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo_countries c WHERE c.geoname_id = r.geoname_id) THEN 'unknown_location' END) AS issues FROM r)
SELECT * FROM i WHERE issues <> ''
