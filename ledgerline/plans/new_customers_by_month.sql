-- Customers counted by the month of their first readable order date.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
firsts AS (
    SELECT CustomerKey, min(CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END) AS first_date
    FROM sales WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey
)
SELECT CAST(year(first_date) AS INT) AS first_year, CAST(month(first_date) AS INT) AS first_month,
       CAST(count(*) AS BIGINT) AS new_customers
FROM firsts WHERE first_date IS NOT NULL
GROUP BY first_year, first_month
