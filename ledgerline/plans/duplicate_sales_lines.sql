-- Sales lines stored more than once within a yearly table.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CAST(SalesYear AS INT) AS SalesYear, OrderDate, OrderNumber, OrderLineItem, ProductKey,
       CustomerKey, TerritoryKey, OrderQuantity, CAST(count(*) AS BIGINT) AS copies
FROM sales
GROUP BY ALL
HAVING count(*) >= 2
