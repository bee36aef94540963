WITH p AS (
  SELECT product_name, CAST(date_trunc('week', purchase_date) AS DATE) AS week_start FROM purchase_events
  WHERE product_name IS NOT NULL AND purchase_date IS NOT NULL
), n AS (SELECT product_name, week_start, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT week_start, count(*) AS n FROM p GROUP BY ALL),
k AS (
  SELECT product_name, week_start FROM n UNION SELECT product_name, week_start + 7 FROM n
  WHERE week_start + 7 <= (SELECT max(week_start) FROM n)
)
SELECT k.product_name, k.week_start, coalesce(a.n, 0), coalesce(b.n, 0),
  CASE WHEN ta.n > 0 THEN coalesce(a.n, 0) / ta.n END, CASE WHEN tb.n > 0 THEN coalesce(b.n, 0) / tb.n END
FROM k LEFT JOIN n a ON a.product_name = k.product_name AND a.week_start = k.week_start
LEFT JOIN n b ON b.product_name = k.product_name AND b.week_start = k.week_start - 7
LEFT JOIN t ta ON ta.week_start = k.week_start LEFT JOIN t tb ON tb.week_start = k.week_start - 7
