WITH lines_parsed AS (SELECT NULLIF(a[1], '') AS product_name,
  CASE WHEN regexp_full_match(NULLIF(a[2], ''), '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(a[2] AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(NULLIF(a[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(a[3], ''), '%Y-%m-%d %H:%M:%S') END AS purchase_date, NULLIF(a[4], '') AS product_category, NULLIF(a[5], '') AS ip_address, received_at
  FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS a, received_at FROM event_lines)),
days AS (SELECT date_trunc('hour', purchase_date) AS window_start, product_category, CAST(received_at AS DATE) AS arrival_day,
  COUNT(*) AS n, SUM(ROUND(price * 100)::BIGINT) AS cents FROM lines_parsed WHERE purchase_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT window_start, product_category, arrival_day, CAST(row_number() OVER w AS INTEGER) AS version,
  SUM(n) OVER w AS purchases, SUM(cents) OVER w / 100.0 AS spending
FROM days WINDOW w AS (PARTITION BY window_start, product_category ORDER BY arrival_day)
