-- The calendar month with the highest pooled list-price value.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
subtotals AS (
    SELECT s.SalesYear, CAST(month(CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END) AS INT) AS order_month,
           count(*) AS rows, round(coalesce(sum(p.ProductPrice), 0), 2) AS value
    FROM sales s JOIN products p ON p.ProductKey = s.ProductKey
    GROUP BY s.SalesYear, order_month
)
SELECT order_month, CAST(sum(value) AS DECIMAL(38,2)) AS total_value
FROM subtotals GROUP BY order_month
ORDER BY total_value DESC, order_month NULLS LAST
LIMIT 1
