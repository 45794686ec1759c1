-- Products whose names are alike apart from case, accents and spacing.
WITH keyed AS (
    SELECT ProductKey,
           strip_accents(lower(trim(regexp_replace(ProductName, '\s+', ' ', 'g')))) AS name_key
    FROM products WHERE ProductName IS NOT NULL
),
grouped AS (
    SELECT name_key, min(ProductKey) AS group_key, count(*) AS group_size
    FROM keyed GROUP BY name_key HAVING count(*) >= 2
)
SELECT k.ProductKey, g.group_key, CAST(g.group_size AS BIGINT) AS group_size
FROM keyed k JOIN grouped g ON g.name_key = k.name_key
