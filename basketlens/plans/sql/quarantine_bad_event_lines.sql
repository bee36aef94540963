WITH s AS (SELECT seq, regexp_replace(value, '\r$', '') AS v FROM event_lines),
r AS (SELECT seq, v AS value, CASE
  WHEN v = '' THEN 'empty'
  WHEN len(string_split(v, ',')) <> 5 THEN 'field_count'
  WHEN coalesce(split_part(v, ',', 1), '') = '' THEN 'product'
  WHEN NOT regexp_full_match(coalesce(split_part(v, ',', 2), ''), '-?[0-9]+([.][0-9]{1,2})?') THEN 'price'
  WHEN (CASE WHEN regexp_full_match(coalesce(split_part(v, ',', 3), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(coalesce(split_part(v, ',', 3), ''), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'time'
  WHEN coalesce(split_part(v, ',', 4), '') = '' THEN 'category'
  WHEN NOT regexp_full_match(coalesce(split_part(v, ',', 5), ''), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN 'address' END AS reason FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
