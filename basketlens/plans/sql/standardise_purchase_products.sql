WITH p AS (SELECT *, NULLIF(lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')), '') AS product FROM purchase_events),
names AS (SELECT product, product_name AS name FROM p WHERE product IS NOT NULL GROUP BY product, product_name
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY COUNT(*) DESC, product_name) = 1),
categories AS (SELECT product, product_category AS category FROM p WHERE product IS NOT NULL AND product_category IS NOT NULL GROUP BY product, product_category
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY COUNT(*) DESC, product_category) = 1)
SELECT COALESCE(name, product_name) AS product_name, price, purchase_date, COALESCE(category, product_category) AS product_category,
  ip_address, year, month, day
FROM p LEFT JOIN names USING (product) LEFT JOIN categories USING (product)
