WITH lines_parsed AS (SELECT NULLIF(a[1], '') AS product_name,
  CASE WHEN regexp_full_match(NULLIF(a[2], ''), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(a[2] AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(NULLIF(a[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(a[3], ''), '%Y-%m-%d %H:%M:%S') END AS purchase_date, NULLIF(a[4], '') AS product_category, NULLIF(a[5], '') AS ip_address
  FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS a FROM event_lines))
SELECT product_category, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending FROM lines_parsed GROUP BY 1
