-- The 100 product pairs bought together in the most orders.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
items AS (
    SELECT DISTINCT SalesYear, OrderNumber, ProductKey FROM sales WHERE ProductKey IS NOT NULL
)
SELECT a.ProductKey AS product_a, b.ProductKey AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM items a
JOIN items b ON a.SalesYear = b.SalesYear AND a.OrderNumber = b.OrderNumber
            AND a.ProductKey < b.ProductKey
GROUP BY a.ProductKey, b.ProductKey
ORDER BY orders DESC, product_a, product_b
LIMIT 100
