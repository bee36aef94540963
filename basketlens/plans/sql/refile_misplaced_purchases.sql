SELECT product_name, price, purchase_date, product_category, ip_address,
  COALESCE(year(purchase_date), year)::INTEGER AS year, COALESCE(month(purchase_date), month)::INTEGER AS month,
  COALESCE(day(purchase_date), day)::INTEGER AS day
FROM purchase_events
