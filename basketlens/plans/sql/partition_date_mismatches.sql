SELECT product_name, price, purchase_date, ip_address, make_date(year, month, day) AS partition_day,
  CAST(date_diff('day', make_date(year, month, day), CAST(purchase_date AS DATE)) AS INTEGER) AS days_off
FROM purchase_events WHERE purchase_date IS NOT NULL AND CAST(purchase_date AS DATE) <> make_date(year, month, day)
