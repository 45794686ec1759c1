-- Per sales year and category: order lines, units and list-price value.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CAST(s.SalesYear AS INT) AS SalesYear, ps.ProductCategoryKey, pc.CategoryName,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(s.OrderQuantity) AS BIGINT) AS units,
       CAST(round(coalesce(sum(p.ProductPrice), 0), 2) AS DECIMAL(38,2)) AS value
FROM sales s
JOIN products p ON p.ProductKey = s.ProductKey
JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN product_categories pc ON pc.ProductCategoryKey = ps.ProductCategoryKey
GROUP BY s.SalesYear, ps.ProductCategoryKey, pc.CategoryName
