-- Sales rows whose customer exists, with the customer's name.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT CAST(s.SalesYear AS INT) AS SalesYear, s.OrderNumber, s.OrderLineItem, s.CustomerKey,
       c.FirstName, c.LastName, s.ProductKey
FROM sales s JOIN customers c ON c.CustomerKey = s.CustomerKey
