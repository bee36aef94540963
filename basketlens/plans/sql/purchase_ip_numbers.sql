WITH a AS (SELECT ip_address, CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS ip_unsigned FROM purchase_events)
SELECT ip_address, ip_unsigned, CASE WHEN ip_unsigned >= 2147483648 THEN ip_unsigned - 4294967296 ELSE ip_unsigned END AS ip_signed FROM a
