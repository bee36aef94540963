WITH e AS (SELECT seq, value, CASE WHEN regexp_full_match(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(NULLIF(regexp_extract(value, ',([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),', 1), ''), '%Y-%m-%d %H:%M:%S') END AS event_time FROM event_lines)
SELECT seq, value, event_time, epoch_ms(event_time) AS event_millis FROM e
