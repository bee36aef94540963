WITH s AS (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS a FROM event_lines),
u AS (SELECT CAST((CASE WHEN regexp_full_match(a[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(a[3], '%Y-%m-%d %H:%M:%S') END) AS DATE) AS day, a[4] AS product_category, TRY_CAST(a[2] AS DOUBLE) AS price FROM s
  WHERE len(a) >= 5 AND (CASE WHEN regexp_full_match(a[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(a[3], '%Y-%m-%d %H:%M:%S') END) IS NOT NULL AND regexp_full_match(a[2], '-?[0-9]+([.][0-9]+)?'))
SELECT day, product_category, COUNT(*) AS purchases, SUM(ROUND(price * 100)::BIGINT) / 100.0 AS spending FROM u GROUP BY 1, 2
