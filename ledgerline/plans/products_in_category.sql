-- Products of category 1.
SELECT p.ProductKey, p.ProductName, p.ProductSubcategoryKey, ps.ProductCategoryKey
FROM products p
JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
WHERE ps.ProductCategoryKey = 1
