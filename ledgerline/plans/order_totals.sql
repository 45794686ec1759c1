-- One row per sales order: lines, units and list-price value.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CAST(s.SalesYear AS INT) AS SalesYear, s.OrderNumber, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(s.OrderQuantity) AS BIGINT) AS units,
       CAST(round(coalesce(sum(p.ProductPrice), 0), 2) AS DECIMAL(38,2)) AS value
FROM sales s LEFT JOIN products p ON p.ProductKey = s.ProductKey
GROUP BY s.SalesYear, s.OrderNumber
