-- Catalog products that appear in no sales year.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT p.ProductKey, p.ProductName FROM products p
WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.ProductKey = p.ProductKey)
