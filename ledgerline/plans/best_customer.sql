-- The customer with the most sales rows over all three years.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
)
SELECT c.CustomerKey, c.FirstName, c.LastName, CAST(count(*) AS BIGINT) AS total_purchases
FROM sales s JOIN customers c ON c.CustomerKey = s.CustomerKey
GROUP BY c.CustomerKey, c.FirstName, c.LastName
ORDER BY total_purchases DESC, c.CustomerKey
LIMIT 1
