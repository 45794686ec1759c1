-- All three yearly sales tables tagged with their table's year.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CAST(SalesYear AS INT) AS SalesYear, OrderDate, OrderNumber, OrderLineItem, ProductKey,
       CustomerKey, TerritoryKey, OrderQuantity
FROM sales
