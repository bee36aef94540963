WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(network, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}/(3[0-2]|[12]?[0-9])') THEN TRY_CAST(split_part(network, '/', 2) AS INTEGER) END AS plen,
         CASE WHEN regexp_full_match(split_part(network, '/', 1), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) END AS addr
  FROM ip_network_releases),
blocks AS (
  SELECT DISTINCT release_date, geoname_id, plen, addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) AS lo,
    addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) + (CAST(1 AS BIGINT) << (32 - plen)) - 1 AS hi
  FROM parsed WHERE plen IS NOT NULL AND geoname_id IS NOT NULL),
steps AS (
  SELECT * FROM (SELECT release_date, lag(release_date) OVER (ORDER BY release_date) AS before
                 FROM (SELECT DISTINCT release_date FROM ip_network_releases)) WHERE before IS NOT NULL),
borders AS (
  SELECT DISTINCT s.release_date, s.before, unnest([lo, hi + 1]) AS lo FROM steps s JOIN blocks b ON b.release_date IN (s.release_date, s.before)),
pieces AS (SELECT *, lead(lo) OVER (PARTITION BY release_date ORDER BY lo) - lo AS addresses FROM borders),
old AS (
  SELECT p.release_date, p.lo, b.geoname_id FROM pieces p JOIN blocks b ON b.release_date = p.before AND p.lo BETWEEN b.lo AND b.hi
  QUALIFY row_number() OVER (PARTITION BY p.release_date, p.lo ORDER BY b.plen DESC, b.geoname_id) = 1),
new AS (
  SELECT p.release_date, p.lo, b.geoname_id FROM pieces p JOIN blocks b ON b.release_date = p.release_date AND p.lo BETWEEN b.lo AND b.hi
  QUALIFY row_number() OVER (PARTITION BY p.release_date, p.lo ORDER BY b.plen DESC, b.geoname_id) = 1)
SELECT p.release_date, old.geoname_id AS old_geoname_id, new.geoname_id AS new_geoname_id, CAST(SUM(addresses) AS BIGINT) AS addresses
FROM pieces p LEFT JOIN old ON p.release_date = old.release_date AND p.lo = old.lo
  LEFT JOIN new ON p.release_date = new.release_date AND p.lo = new.lo
WHERE old.geoname_id IS DISTINCT FROM new.geoname_id
GROUP BY ALL
