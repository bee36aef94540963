WITH c AS (SELECT product_category, COUNT(*) AS purchases FROM purchase_events GROUP BY 1)
SELECT product_category, purchases, CAST(row_number() OVER (ORDER BY purchases DESC, product_category ASC NULLS LAST) AS INTEGER) AS row_num FROM c
