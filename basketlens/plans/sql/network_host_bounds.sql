WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(network, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}/(3[0-2]|[12]?[0-9])') THEN TRY_CAST(split_part(network, '/', 2) AS INTEGER) END AS plen,
         CASE WHEN regexp_full_match(split_part(network, '/', 1), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) END AS addr
  FROM ip_networks),
blocks AS (
  SELECT *, addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) AS net FROM parsed WHERE plen IS NOT NULL),
usable AS (
  SELECT *, net + 1 AS lo, net + (CAST(1 AS BIGINT) << (32 - plen)) - 2 AS hi FROM blocks WHERE plen <= 30),
b AS (SELECT network, CASE WHEN plen <= 30 THEN addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) + 1 WHEN plen IS NOT NULL THEN CAST(0 AS BIGINT) END AS first_host,
  CASE WHEN plen <= 30 THEN addr - (addr % (CAST(1 AS BIGINT) << (32 - plen))) + (CAST(1 AS BIGINT) << (32 - plen)) - 2 WHEN plen IS NOT NULL THEN CAST(0 AS BIGINT) END AS last_host
  FROM parsed)
SELECT network, first_host, last_host, CAST(first_host // 16777216 % 256 AS VARCHAR) || '.' || CAST(first_host // 65536 % 256 AS VARCHAR) || '.' || CAST(first_host // 256 % 256 AS VARCHAR) || '.' || CAST(first_host % 256 AS VARCHAR) AS first_text, CAST(last_host // 16777216 % 256 AS VARCHAR) || '.' || CAST(last_host // 65536 % 256 AS VARCHAR) || '.' || CAST(last_host // 256 % 256 AS VARCHAR) || '.' || CAST(last_host % 256 AS VARCHAR) AS last_text FROM b
