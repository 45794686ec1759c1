-- Per sales year and category: list value, list cost and margin.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
totals AS (
    SELECT s.SalesYear, ps.ProductCategoryKey,
           round(coalesce(sum(p.ProductPrice), 0), 2) AS value,
           round(coalesce(sum(p.ProductCost), 0), 2) AS cost
    FROM sales s
    JOIN products p ON p.ProductKey = s.ProductKey
    JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
    GROUP BY s.SalesYear, ps.ProductCategoryKey
)
SELECT CAST(SalesYear AS INT) AS SalesYear, ProductCategoryKey,
       CAST(value AS DECIMAL(38,2)) AS value, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(value - cost AS DECIMAL(38,2)) AS margin
FROM totals
