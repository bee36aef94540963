SELECT product_category, CAST(floor(ROUND(price * 100)::BIGINT / 1000) * 10 AS INTEGER) AS band_start, COUNT(*) AS purchases
FROM purchase_events WHERE price IS NOT NULL GROUP BY 1, 2
