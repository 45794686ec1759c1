-- The ten most-sold products of category 1, counted in sales rows.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT p.ProductKey, p.ProductName, CAST(count(*) AS BIGINT) AS total_sales
FROM sales s
JOIN products p ON p.ProductKey = s.ProductKey
JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
WHERE ps.ProductCategoryKey = 1
GROUP BY p.ProductKey, p.ProductName
ORDER BY total_sales DESC, p.ProductKey
LIMIT 10
