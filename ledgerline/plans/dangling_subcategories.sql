-- Products whose subcategory, or its category, does not exist.
SELECT p.ProductKey, p.ProductSubcategoryKey,
       CASE WHEN ps.ProductSubcategoryKey IS NULL THEN 'no_subcategory' ELSE 'no_category' END
           AS problem
FROM products p
LEFT JOIN product_subcategories ps ON ps.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN product_categories pc ON pc.ProductCategoryKey = ps.ProductCategoryKey
WHERE ps.ProductSubcategoryKey IS NULL OR pc.ProductCategoryKey IS NULL
