-- Customers of each first-year cohort buying again in each later sales year.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
active AS (SELECT DISTINCT CustomerKey, SalesYear FROM sales WHERE CustomerKey IS NOT NULL),
cohorts AS (SELECT CustomerKey, min(SalesYear) AS cohort_year FROM active GROUP BY CustomerKey),
grid AS (
    SELECT DISTINCT c.cohort_year, y.SalesYear
    FROM cohorts c, (VALUES (2015), (2016), (2017)) y(SalesYear)
    WHERE y.SalesYear >= c.cohort_year
)
SELECT CAST(g.cohort_year AS INT) AS cohort_year, CAST(g.SalesYear AS INT) AS SalesYear,
       CAST(count(a.CustomerKey) AS BIGINT) AS customers
FROM grid g
LEFT JOIN cohorts c ON c.cohort_year = g.cohort_year
LEFT JOIN active a ON a.CustomerKey = c.CustomerKey AND a.SalesYear = g.SalesYear
GROUP BY g.cohort_year, g.SalesYear
