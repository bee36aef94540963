SELECT product_name, price, purchase_date, product_category, ip_address, year, month, day FROM purchase_events
