-- The ten customers with the most sales rows, ranked.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
counted AS (
    SELECT c.CustomerKey, c.FirstName, c.LastName, count(*) AS total_purchases
    FROM sales s JOIN customers c ON c.CustomerKey = s.CustomerKey
    GROUP BY c.CustomerKey, c.FirstName, c.LastName
)
SELECT CAST(row_number() OVER (ORDER BY total_purchases DESC, CustomerKey) AS INT) AS rank,
       CustomerKey, FirstName, LastName, CAST(total_purchases AS BIGINT) AS total_purchases
FROM counted
ORDER BY total_purchases DESC, CustomerKey
LIMIT 10
