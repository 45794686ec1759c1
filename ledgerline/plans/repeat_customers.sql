-- Customers with rows in at least two yearly tables.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CustomerKey, CAST(count(DISTINCT SalesYear) AS INT) AS years_active,
       CAST(min(SalesYear) AS INT) AS first_year, CAST(max(SalesYear) AS INT) AS last_year
FROM sales WHERE CustomerKey IS NOT NULL
GROUP BY CustomerKey HAVING count(DISTINCT SalesYear) >= 2
