WITH s AS (SELECT product_name, COUNT(*) AS purchases, lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS normal_name
  FROM purchase_events WHERE product_name IS NOT NULL GROUP BY product_name),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY normal_name) AS spellings FROM s)
SELECT normal_name, product_name, purchases, spellings FROM k WHERE spellings >= 2
