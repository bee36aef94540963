SELECT value, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day
FROM (SELECT value, CASE WHEN regexp_full_match(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '%Y-%m-%d %H:%M:%S') END AS t FROM event_lines)
