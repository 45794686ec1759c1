-- The catalog without keys named by deletes from known, active admins.
SELECT ProductKey, ProductSubcategoryKey, ProductSKU, ProductName, ModelName, ProductDescription, ProductColor, ProductSize, ProductStyle, ProductCost, ProductPrice FROM products p
WHERE NOT EXISTS (
    SELECT 1 FROM product_changes c JOIN app_users u ON u.username = c.username
    WHERE c.op = 'delete' AND u.role = 'admin' AND NOT coalesce(u.disabled, false)
      AND c.ProductKey = p.ProductKey
)
