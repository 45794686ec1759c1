-- Per sales year, value rolled up from region to country to territory group to all.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
placed AS (
    SELECT s.SalesYear, t.TerritoryGroup, t.Country, t.Region, p.ProductPrice
    FROM sales s
    JOIN products p ON p.ProductKey = s.ProductKey
    JOIN territories t ON t.TerritoryKey = s.TerritoryKey
)
SELECT CAST(SalesYear AS INT) AS SalesYear,
       CASE grouping(TerritoryGroup, Country, Region)
            WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'group' ELSE 'all' END AS level,
       TerritoryGroup, Country, Region, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(coalesce(sum(ProductPrice), 0), 2) AS DECIMAL(38,2)) AS value
FROM placed
GROUP BY SalesYear, ROLLUP (TerritoryGroup, Country, Region)
