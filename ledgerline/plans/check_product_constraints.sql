-- Catalog rows that break a column limit or the key rule.
SELECT ProductKey, 'sku_too_long' AS rule FROM products WHERE length(ProductSKU) > 15
UNION ALL SELECT ProductKey, 'color_too_long' FROM products WHERE length(ProductColor) > 25
UNION ALL SELECT ProductKey, 'size_too_long' FROM products WHERE length(ProductSize) > 5
UNION ALL SELECT ProductKey, 'style_too_long' FROM products WHERE length(ProductStyle) > 1
UNION ALL SELECT ProductKey, 'subcategory_null' FROM products WHERE ProductSubcategoryKey IS NULL
UNION ALL SELECT ProductKey, 'duplicate_key' FROM products GROUP BY ProductKey HAVING count(*) > 1
