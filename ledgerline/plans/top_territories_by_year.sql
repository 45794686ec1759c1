-- Per sales year, territories at or above the year's average value per territory.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
subtotals AS (
    SELECT s.SalesYear, s.TerritoryKey, count(*) AS rows,
           coalesce(sum(p.ProductPrice), 0) AS raw_value
    FROM sales s JOIN products p ON p.ProductKey = s.ProductKey
    GROUP BY s.SalesYear, s.TerritoryKey
),
per_year AS (
    SELECT SalesYear, count(TerritoryKey) AS territories, round(sum(raw_value), 2) AS grand_total
    FROM subtotals GROUP BY SalesYear
)
SELECT CAST(t.SalesYear AS INT) AS SalesYear, t.TerritoryKey,
       CAST(round(t.raw_value, 2) AS DECIMAL(38,2)) AS total_value
FROM subtotals t JOIN per_year y ON y.SalesYear = t.SalesYear
WHERE y.territories > 0 AND round(t.raw_value, 2) * y.territories >= y.grand_total
