SELECT product_name, price, purchase_date, product_category, ip_address, year, month, day, COUNT(*) AS copies
FROM purchase_events GROUP BY ALL HAVING COUNT(*) >= 2
