-- One profile row per buying customer.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
dated AS (SELECT *, CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS order_date FROM sales)
SELECT d.CustomerKey, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (d.SalesYear, d.OrderNumber)) AS BIGINT) AS orders,
       CAST(sum(d.OrderQuantity) AS BIGINT) AS units,
       CAST(round(coalesce(sum(p.ProductPrice), 0), 2) AS DECIMAL(38,2)) AS value,
       min(d.order_date) AS first_order, max(d.order_date) AS last_order,
       CAST(count(DISTINCT d.SalesYear) AS INT) AS years_active
FROM dated d
JOIN customers c ON c.CustomerKey = d.CustomerKey
LEFT JOIN products p ON p.ProductKey = d.ProductKey
GROUP BY d.CustomerKey
