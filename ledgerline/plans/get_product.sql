-- The product with key 1.
SELECT ProductKey, ProductSubcategoryKey, ProductSKU, ProductName, ModelName, ProductDescription, ProductColor, ProductSize, ProductStyle, ProductCost, ProductPrice FROM products WHERE ProductKey = 1
