-- Per sales year: rows and rows with missing, unreadable or other-year dates.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
dated AS (SELECT SalesYear, OrderDate, CASE WHEN regexp_full_match(trim(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(OrderDate), '%m/%d/%Y') AS DATE) END AS d FROM sales)
SELECT CAST(SalesYear AS INT) AS SalesYear, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE OrderDate IS NULL) AS BIGINT) AS null_date,
       CAST(count(*) FILTER (WHERE OrderDate IS NOT NULL AND d IS NULL) AS BIGINT) AS bad_date,
       CAST(count(*) FILTER (WHERE d IS NOT NULL AND year(d) <> SalesYear) AS BIGINT) AS other_year
FROM dated GROUP BY SalesYear
