SELECT concat_ws(',', coalesce(product_name, ''), coalesce(CAST(CAST(price AS DECIMAL(20, 2)) AS VARCHAR), ''),
  coalesce(strftime(purchase_date, '%Y-%m-%d %H:%M:%S'), ''), coalesce(product_category, ''), coalesce(ip_address, '')) AS line FROM purchase_events
