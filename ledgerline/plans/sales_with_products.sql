-- Sales rows whose product exists, with its name and current list price.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CAST(s.SalesYear AS INT) AS SalesYear, s.OrderNumber, s.OrderLineItem, s.ProductKey,
       p.ProductName, p.ProductPrice, s.CustomerKey, s.TerritoryKey
FROM sales s JOIN products p ON p.ProductKey = s.ProductKey
