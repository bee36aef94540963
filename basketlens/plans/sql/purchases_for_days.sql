SELECT * FROM purchase_events WHERE make_date(year, month, day) BETWEEN DATE '2025-03-04' AND DATE '2025-03-10'
