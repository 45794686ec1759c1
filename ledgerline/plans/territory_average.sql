-- Per sales year: territories with sales, rounded grand total, value per territory.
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
SELECT CAST(SalesYear AS INT) AS SalesYear, CAST(territories AS BIGINT) AS territories,
       CAST(grand_total AS DECIMAL(38,2)) AS grand_total,
       CASE WHEN territories > 0
            THEN CAST(round(CAST(grand_total AS DECIMAL(38,10)) / territories, 6) AS DECIMAL(38,6))
       END AS threshold
FROM per_year
