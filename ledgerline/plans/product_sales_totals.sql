-- Sales rows per non-null product key over all three yearly tables.
WITH sales AS (
    SELECT ProductKey FROM sales_2015
    UNION ALL SELECT ProductKey FROM sales_2016
    UNION ALL SELECT ProductKey FROM sales_2017
)
SELECT ProductKey, CAST(count(*) AS BIGINT) AS total_rows
FROM sales WHERE ProductKey IS NOT NULL GROUP BY ProductKey
