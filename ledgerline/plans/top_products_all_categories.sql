-- The ten most-sold products of every category, ranked within the category.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
counted AS (
    SELECT p.ProductKey, p.ProductName, ps.ProductCategoryKey, count(*) AS total_sales
    FROM sales s
    JOIN products p ON p.ProductKey = s.ProductKey
    JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
    GROUP BY p.ProductKey, p.ProductName, ps.ProductCategoryKey
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ProductCategoryKey
                                 ORDER BY total_sales DESC, ProductKey) AS rnk
    FROM counted
)
SELECT CAST(ProductCategoryKey AS INT) AS ProductCategoryKey, CAST(rnk AS INT) AS rank,
       ProductKey, ProductName, CAST(total_sales AS BIGINT) AS total_sales
FROM ranked WHERE rnk <= 10
