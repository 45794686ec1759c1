-- Per category and sales year: value, previous year's value and the change.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
yearly AS (
    SELECT ps.ProductCategoryKey, s.SalesYear,
           round(coalesce(sum(p.ProductPrice), 0), 2) AS value
    FROM sales s
    JOIN products p ON p.ProductKey = s.ProductKey
    JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
    GROUP BY ps.ProductCategoryKey, s.SalesYear
),
placed AS (
    SELECT y.*, b.value AS previous_value
    FROM yearly y LEFT JOIN yearly b
      ON b.ProductCategoryKey = y.ProductCategoryKey AND b.SalesYear = y.SalesYear - 1
),
-- The percentage is rounded half away from zero in exact integer arithmetic on cents.
cents AS (
    SELECT *, CAST((value - previous_value) * 100 AS HUGEINT) AS c,
           CAST(previous_value * 100 AS HUGEINT) AS p
    FROM placed
)
SELECT ProductCategoryKey, CAST(SalesYear AS INT) AS SalesYear,
       CAST(value AS DECIMAL(38,2)) AS value, CAST(previous_value AS DECIMAL(38,2)) AS previous_value,
       CAST(value - previous_value AS DECIMAL(38,2)) AS growth,
       CASE WHEN p <> 0
            THEN CAST(sign(c) * sign(p) * ((abs(c) * 20000 + abs(p)) // (2 * abs(p))) AS DECIMAL(38,0))
                 / 100 END :: DECIMAL(38,2) AS growth_pct
FROM cents
