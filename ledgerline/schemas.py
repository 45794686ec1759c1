"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 4)
MONEY_TOTAL = DecimalType(38, 2)

# The ten fields a client sends for a product; the key is generated.
PRODUCT_FIELDS = [
    "ProductSubcategoryKey",
    "ProductSKU",
    "ProductName",
    "ModelName",
    "ProductDescription",
    "ProductColor",
    "ProductSize",
    "ProductStyle",
    "ProductCost",
    "ProductPrice",
]
PRODUCT_COLUMNS = ["ProductKey"] + PRODUCT_FIELDS
PRODUCT_TEXT_FIELDS = [
    "ProductSKU",
    "ProductName",
    "ModelName",
    "ProductDescription",
    "ProductColor",
    "ProductSize",
    "ProductStyle",
]
PRODUCT_MONEY_FIELDS = ["ProductCost", "ProductPrice"]

# Column length limits of the product table (characters).
PRODUCT_LENGTH_LIMITS = {
    "ProductSKU": 15,
    "ProductColor": 25,
    "ProductSize": 5,
    "ProductStyle": 1,
}

PRODUCT_PAYLOAD = StructType(
    [
        StructField("ProductSubcategoryKey", IntegerType()),
        StructField("ProductSKU", StringType()),
        StructField("ProductName", StringType()),
        StructField("ModelName", StringType()),
        StructField("ProductDescription", StringType()),
        StructField("ProductColor", StringType()),
        StructField("ProductSize", StringType()),
        StructField("ProductStyle", StringType()),
        StructField("ProductCost", MONEY),
        StructField("ProductPrice", MONEY),
    ]
)

PRODUCTS = StructType([StructField("ProductKey", LongType())] + PRODUCT_PAYLOAD.fields)

PRODUCT_SUBCATEGORIES = StructType(
    [
        StructField("ProductSubcategoryKey", IntegerType()),
        StructField("SubcategoryName", StringType()),
        StructField("ProductCategoryKey", IntegerType()),
    ]
)

PRODUCT_CATEGORIES = StructType(
    [
        StructField("ProductCategoryKey", IntegerType()),
        StructField("CategoryName", StringType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("CustomerKey", LongType()),
        StructField("FirstName", StringType()),
        StructField("LastName", StringType()),
    ]
)

TERRITORIES = StructType(
    [
        StructField("TerritoryKey", IntegerType()),
        StructField("Region", StringType()),
        StructField("Country", StringType()),
        StructField("TerritoryGroup", StringType()),
    ]
)

# One yearly sales table; the year is the table's, not the order date's.
SALES = StructType(
    [
        StructField("OrderDate", StringType()),
        StructField("OrderNumber", StringType()),
        StructField("OrderLineItem", IntegerType()),
        StructField("ProductKey", LongType()),
        StructField("CustomerKey", LongType()),
        StructField("TerritoryKey", IntegerType()),
        StructField("OrderQuantity", IntegerType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES.fields]
SALES_YEARS = (2015, 2016, 2017)

APP_USERS = StructType(
    [
        StructField("username", StringType()),
        StructField("role", StringType()),
        StructField("disabled", BooleanType()),
    ]
)

PRODUCT_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("username", StringType()),
        StructField("op", StringType()),
        StructField("ProductKey", LongType()),
        StructField("body", StringType()),
    ]
)

# What became of each change request, as stored with the catalog it led to.
OUTCOMES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("op", StringType()),
        StructField("status", StringType()),
        StructField("ProductKey", LongType()),
    ]
)

# The same for daily batches: next_key is the next free key after the request's batch.
BATCH_OUTCOMES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("batch_date", DateType()),
        StructField("op", StringType()),
        StructField("status", StringType()),
        StructField("ProductKey", LongType()),
        StructField("next_key", LongType()),
    ]
)

AUDIT = StructType(
    [
        StructField("change_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("level", StringType()),
        StructField("username", StringType()),
        StructField("op", StringType()),
        StructField("status", StringType()),
        StructField("ProductKey", LongType()),
        StructField("payload", StringType()),
    ]
)

VALIDATED_CHANGE = StructType(
    [
        StructField("change_id", LongType()),
        StructField("valid", BooleanType()),
        StructField("errors", ArrayType(StringType())),
    ]
    + PRODUCT_PAYLOAD.fields
)

TABLES = {
    "products": PRODUCTS,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "product_categories": PRODUCT_CATEGORIES,
    "customers": CUSTOMERS,
    "territories": TERRITORIES,
    "sales_2015": SALES,
    "sales_2016": SALES,
    "sales_2017": SALES,
    "app_users": APP_USERS,
    "product_changes": PRODUCT_CHANGES,
}
