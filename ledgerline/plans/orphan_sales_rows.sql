-- Per sales year and problem: rows with a missing or unknown product, customer or territory.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
flagged AS (
    SELECT s.SalesYear,
           CASE WHEN s.ProductKey IS NULL THEN 'product_null'
                WHEN s.ProductKey NOT IN (SELECT ProductKey FROM products) THEN 'product_unknown' END AS p,
           CASE WHEN s.CustomerKey IS NULL THEN 'customer_null'
                WHEN s.CustomerKey NOT IN (SELECT CustomerKey FROM customers) THEN 'customer_unknown' END AS c,
           CASE WHEN s.TerritoryKey IS NULL THEN 'territory_null'
                WHEN s.TerritoryKey NOT IN (SELECT TerritoryKey FROM territories) THEN 'territory_unknown' END AS t
    FROM sales s
),
problems AS (
    SELECT SalesYear, p AS problem FROM flagged WHERE p IS NOT NULL
    UNION ALL SELECT SalesYear, c FROM flagged WHERE c IS NOT NULL
    UNION ALL SELECT SalesYear, t FROM flagged WHERE t IS NOT NULL
)
SELECT CAST(SalesYear AS INT) AS SalesYear, problem, CAST(count(*) AS BIGINT) AS rows
FROM problems GROUP BY SalesYear, problem
