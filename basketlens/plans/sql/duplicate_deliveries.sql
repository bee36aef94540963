SELECT value, COUNT(*) AS deliveries, MIN(seq) AS first_seq, MAX(seq) AS last_seq,
  date_diff('microsecond', MIN(received_at), MAX(received_at)) / 1e6 AS spread_seconds
FROM event_lines WHERE value <> '' GROUP BY value HAVING COUNT(*) >= 2
