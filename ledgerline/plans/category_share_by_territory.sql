-- Per sales year and territory: each category's value and share of the territory's value.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
rows AS (
    SELECT s.SalesYear, s.TerritoryKey, ps.ProductCategoryKey,
           round(coalesce(sum(p.ProductPrice), 0), 2) AS value
    FROM sales s
    JOIN products p ON p.ProductKey = s.ProductKey
    LEFT JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
    GROUP BY s.SalesYear, s.TerritoryKey, ps.ProductCategoryKey
),
placed AS (
    SELECT *, sum(value) OVER (PARTITION BY SalesYear, TerritoryKey) AS total FROM rows
)
-- The share is rounded half away from zero in exact integer arithmetic on cents.
, cents AS (
    SELECT *, CAST(value * 100 AS HUGEINT) AS v, CAST(total * 100 AS HUGEINT) AS t FROM placed
)
SELECT CAST(SalesYear AS INT) AS SalesYear, TerritoryKey, ProductCategoryKey,
       CAST(value AS DECIMAL(38,2)) AS value,
       CASE WHEN t <> 0
            THEN CAST(sign(v) * sign(t) * ((abs(v) * 20000 + abs(t)) // (2 * abs(t))) AS DECIMAL(38,0))
                 / 10000 END :: DECIMAL(38,4) AS share
FROM cents
