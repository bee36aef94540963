SELECT product_name, price, purchase_date, product_category, ip_address, year, month, day FROM purchase_events
UNION ALL
SELECT * FROM (
WITH s AS (SELECT value, regexp_replace(value, '\r$', '') AS v, CASE WHEN regexp_full_match(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '%Y-%m-%d %H:%M:%S') END AS t FROM event_lines),
f AS (SELECT *, string_split(v, ',') AS a FROM s)
SELECT NULLIF(a[1], '') AS product_name,
  CASE WHEN regexp_full_match(NULLIF(a[2], ''), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(a[2] AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(NULLIF(a[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(a[3], ''), '%Y-%m-%d %H:%M:%S') END AS purchase_date, NULLIF(a[4], '') AS product_category, NULLIF(a[5], '') AS ip_address,
  CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day FROM f
) AS loaded WHERE year IS NOT NULL
