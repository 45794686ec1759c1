-- Sales rows per product key by year and in total, flagging keys not in the catalog.
WITH sales AS (
    SELECT 2015 AS SalesYear, * FROM sales_2015
    UNION ALL SELECT 2016 AS SalesYear, * FROM sales_2016
    UNION ALL SELECT 2017 AS SalesYear, * FROM sales_2017
),
counted AS (
    SELECT ProductKey,
           count(*) FILTER (WHERE SalesYear = 2015) AS rows_2015,
           count(*) FILTER (WHERE SalesYear = 2016) AS rows_2016,
           count(*) FILTER (WHERE SalesYear = 2017) AS rows_2017
    FROM sales WHERE ProductKey IS NOT NULL GROUP BY ProductKey
)
SELECT ProductKey, CAST(rows_2015 AS BIGINT) AS rows_2015, CAST(rows_2016 AS BIGINT) AS rows_2016,
       CAST(rows_2017 AS BIGINT) AS rows_2017,
       CAST(rows_2015 + rows_2016 + rows_2017 AS BIGINT) AS total_rows,
       ProductKey IN (SELECT ProductKey FROM products WHERE ProductKey IS NOT NULL) AS in_catalog
FROM counted
