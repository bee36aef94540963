WITH e AS (SELECT CAST(received_at AS DATE) AS arrival_day, CASE WHEN regexp_full_match(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '%Y-%m-%d %H:%M:%S') END AS t, received_at FROM event_lines),
l AS (SELECT *, date_diff('microsecond', t, received_at) AS lag FROM e)
SELECT arrival_day, COUNT(*) AS lines, COUNT(*) FILTER (WHERE t IS NULL) AS untimed, MIN(lag) / 3.6e9 AS min_lag_hours,
  MAX(lag) / 3.6e9 AS max_lag_hours, SUM(lag) / COUNT(lag) / 3.6e9 AS mean_lag_hours FROM l GROUP BY 1
