"""What changes between two catalog versions, and what that does to past sales value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import round_money, sum_or_zero
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.schemas import PRODUCT_COLUMNS, PRODUCT_FIELDS


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each product added, removed or changed from ``old`` to ``new``.

    ``changed_fields`` names the fields that differ, in alphabetical order, where both
    versions have the product. The ten fields are those of the new version, or NULL for a
    removed product. Two NULLs are equal, and differ from any value. Text is compared
    exactly.
    """
    before, after = (
        df.select("ProductKey", F.struct(*PRODUCT_FIELDS).alias(name))
        for df, name in ((old, "old"), (new, "new"))
    )
    names = [
        F.when(~F.col(f"old.{x}").eqNullSafe(F.col(f"new.{x}")), F.lit(x))
        for x in sorted(PRODUCT_FIELDS)
    ]
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.size("changed_fields") > 0, "changed")
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (
        before.join(after, "ProductKey", "full")
        .withColumn(
            "changed_fields",
            F.when(both, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>")),
        )
        .select("ProductKey", change.alias("change"), "changed_fields", "new.*")
        .where("change is not null")
    )


def apply_diff(old: DataFrame, diff: DataFrame) -> DataFrame:
    """The new version, from the old one and the differences between them."""
    kept = old.select(*PRODUCT_COLUMNS).join(diff.select("ProductKey"), "ProductKey", "left_anti")
    return kept.union(diff.where("change != 'removed'").select(*PRODUCT_COLUMNS))


def restated_sales_value(
    sales: DataFrame, before: DataFrame, after: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Sales rows and list value per year and category, under two catalog versions.

    A sales row counts under a version that has its product, at that version's price and
    category. Sales are read once and counted per year and product; only these counts are
    joined, so a product with many sales is not a hot key.
    """
    categories = bounded_broadcast(subcategories.select("ProductSubcategoryKey", "ProductCategoryKey"))
    columns = ["ProductKey", "ProductSubcategoryKey", "ProductPrice"]
    products = (
        before.select(*columns, F.lit(False).alias("restated"))
        .union(after.select(*columns, F.lit(True).alias("restated")))
        .join(categories, "ProductSubcategoryKey", "left")
    )
    sold = sales.where(F.col("ProductKey").isNotNull()).groupBy("SalesYear", "ProductKey")
    counted = sold.agg(F.count(F.lit(1)).alias("rows")).join(products, "ProductKey")

    def totals(restated: bool, name: str) -> list:
        rows = F.when(F.col("restated") == restated, F.col("rows"))
        return [
            sum_or_zero(rows).alias(f"rows_{name}"),
            round_money(sum_or_zero(rows * F.col("ProductPrice"))).alias(f"value_{name}"),
        ]

    return counted.groupBy("SalesYear", "ProductCategoryKey").agg(
        *totals(False, "before"), *totals(True, "after")
    )
