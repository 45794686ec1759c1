-- Sales rows per customer key by year and in total, flagging unknown customers.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
counted AS (
    SELECT CustomerKey,
           count(*) FILTER (WHERE SalesYear = 2015) AS rows_2015,
           count(*) FILTER (WHERE SalesYear = 2016) AS rows_2016,
           count(*) FILTER (WHERE SalesYear = 2017) AS rows_2017
    FROM sales WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey
)
SELECT CustomerKey, CAST(rows_2015 AS BIGINT) AS rows_2015, CAST(rows_2016 AS BIGINT) AS rows_2016,
       CAST(rows_2017 AS BIGINT) AS rows_2017,
       CAST(rows_2015 + rows_2016 + rows_2017 AS BIGINT) AS total_rows,
       CustomerKey IN (SELECT CustomerKey FROM customers WHERE CustomerKey IS NOT NULL) AS known
FROM counted
