"""Data-quality reports over the catalog and the sales tables.

Each check aggregates first and joins a dimension only to the aggregated keys,
so a key that holds a large share of the sales rows costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.text import name_key
from ledgerline.operators.joins import attach, bounded_broadcast
from ledgerline.schemas import PRODUCT_LENGTH_LIMITS, SALES_COLUMNS

# Names of the product-table rules, in the order they are reported.
LENGTH_RULES = {
    "ProductSKU": "sku_too_long",
    "ProductColor": "color_too_long",
    "ProductSize": "size_too_long",
    "ProductStyle": "style_too_long",
}


def check_product_constraints(products: DataFrame) -> DataFrame:
    """One row per product key and broken rule of the product table."""
    per_row = [
        F.when(F.length(col) > F.lit(PRODUCT_LENGTH_LIMITS[col]), F.lit(rule))
        for col, rule in LENGTH_RULES.items()
    ] + [F.when(F.col("ProductSubcategoryKey").isNull(), F.lit("subcategory_null"))]
    row_rules = products.select(
        "ProductKey", F.explode(F.array_compact(F.array(*per_row))).alias("rule")
    )
    duplicates = (
        products.groupBy("ProductKey")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("ProductKey", F.lit("duplicate_key").alias("rule"))
    )
    return row_rules.unionByName(duplicates)


def dangling_subcategories(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Products whose subcategory, or that subcategory's category, is missing."""
    subs = subcategories.select(
        "ProductSubcategoryKey", "ProductCategoryKey", F.lit(True).alias("_sub")
    )
    cats = categories.select("ProductCategoryKey", F.lit(True).alias("_cat"))
    placed = products.select("ProductKey", "ProductSubcategoryKey").join(
        bounded_broadcast(subs), "ProductSubcategoryKey", "left"
    )
    placed = placed.join(bounded_broadcast(cats), "ProductCategoryKey", "left")
    problem = F.when(F.col("_sub").isNull(), "no_subcategory").when(
        F.col("_cat").isNull(), "no_category"
    )
    return placed.select("ProductKey", "ProductSubcategoryKey", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Products whose names are alike apart from case, accents and spacing.

    Groups are found by aggregation on the folded name (partial aggregation, so a
    very common name costs one row per task); group members are then matched
    back by that key.
    """
    keyed = products.where(F.col("ProductName").isNotNull()).select(
        "ProductKey", name_key(F.col("ProductName")).alias("_name")
    )
    groups = (
        keyed.groupBy("_name")
        .agg(F.min("ProductKey").alias("group_key"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    # Many products can share a name: broadcast the groups when provably small,
    # otherwise salt the hot names.
    members = attach(keyed, groups, "_name", salt_cols=["ProductKey"])
    return members.select("ProductKey", "group_key", "group_size")


def products_without_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalog products that appear in no sales year."""
    sold = sales.where(F.col("ProductKey").isNotNull()).select("ProductKey").distinct()
    return products.join(sold, "ProductKey", "left_anti").select("ProductKey", "ProductName")


def order_date_quality(sales: DataFrame) -> DataFrame:
    """Per sales year: rows, and rows with missing, unreadable or other-year dates."""
    date = parse_order_date("OrderDate")
    return sales.groupBy("SalesYear").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("OrderDate").isNull()).alias("null_date"),
        F.count_if(F.col("OrderDate").isNotNull() & date.isNull()).alias("bad_date"),
        F.count_if(date.isNotNull() & (F.year(date) != F.col("SalesYear"))).alias("other_year"),
    )


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Groups of equal rows within one yearly table, with their number of copies."""
    return (
        sales.groupBy("SalesYear", *SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _orphans(
    sales: DataFrame, dim: DataFrame, key: str, null_name: str, unknown_name: str
) -> DataFrame:
    counted = sales.groupBy("SalesYear", key).agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(key).distinct().withColumn("_known", F.lit(True))
    flagged = counted.join(known, key, "left")
    problem = F.when(F.col(key).isNull(), F.lit(null_name)).when(
        F.col("_known").isNull(), F.lit(unknown_name)
    )
    return (
        flagged.select("SalesYear", problem.alias("problem"), "_n")
        .where(F.col("problem").isNotNull())
        .groupBy("SalesYear", "problem")
        .agg(F.sum("_n").alias("rows"))
    )


def orphan_sales_rows(
    sales: DataFrame, products: DataFrame, customers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Per sales year and problem, rows with a missing or unknown product, customer or territory."""
    parts = [
        _orphans(sales, products, "ProductKey", "product_null", "product_unknown"),
        _orphans(sales, customers, "CustomerKey", "customer_null", "customer_unknown"),
        _orphans(sales, territories, "TerritoryKey", "territory_null", "territory_unknown"),
    ]
    return reduce(DataFrame.unionByName, parts)
