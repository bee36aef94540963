SELECT year, month, day, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE purchase_date IS NOT NULL AND CAST(purchase_date AS DATE) <> make_date(year, month, day)) AS dated_elsewhere
FROM purchase_events GROUP BY 1, 2, 3
