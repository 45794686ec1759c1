-- Territories whose 2017 value is at least the 2017 average per territory.
WITH subtotals AS (
    SELECT s.TerritoryKey, coalesce(sum(p.ProductPrice), 0) AS raw_value
    FROM sales_2017 s JOIN products p ON p.ProductKey = s.ProductKey
    GROUP BY s.TerritoryKey
),
overall AS (
    SELECT count(TerritoryKey) AS territories, round(sum(raw_value), 2) AS grand_total
    FROM subtotals
)
SELECT t.TerritoryKey, CAST(round(t.raw_value, 2) AS DECIMAL(38,2)) AS total_value
FROM subtotals t, overall o
WHERE o.territories > 0 AND round(t.raw_value, 2) * o.territories >= o.grand_total
ORDER BY total_value DESC, t.TerritoryKey
