"""Sales reports: top products and customers, monthly and territory value.

All reports count or value *sales rows*: a row stored twice counts twice, and
value is the current list price once per row. No report shuffles sales rows to
a join: dimensions are either broadcast under a proven size bound or joined to
already aggregated rows. Every ranking breaks ties by the smaller key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import round_money, rounded_ratio
from ledgerline.operators.joins import attach, bounded_broadcast
from ledgerline.operators.ranking import ranked_top_k, top_k, top_k_per_group
from ledgerline.plans.sales import (
    count_rows_by,
    priced_totals,
    products_with_category,
    with_order_month,
)
from ledgerline.schemas import SALES_YEARS


# --- most sold products and best customers ---------------------------------


def top_products(
    sales: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    category: int = 1,
    k: int = 10,
) -> DataFrame:
    """The k products of a category with the most sales rows.

    Output: ProductKey, ProductName, total_sales. Empty for a category without
    sold products.
    """
    counts = count_rows_by(sales, "ProductKey", "total_sales")
    in_category = subcategories.where(F.col("ProductCategoryKey") == F.lit(category))
    members = products.join(
        bounded_broadcast(in_category.select("ProductSubcategoryKey")),
        "ProductSubcategoryKey",
        "left_semi",
    ).select("ProductKey", "ProductName")
    joined = attach(counts, members, "ProductKey")
    best = top_k(joined, [F.desc("total_sales"), F.asc("ProductKey")], k)
    return best.select("ProductKey", "ProductName", "total_sales")


def top_products_all_categories(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame, k: int = 10
) -> DataFrame:
    """Ranks 1..k of most sold products within every category at once."""
    counts = count_rows_by(sales, "ProductKey", "total_sales")
    members = products_with_category(products, subcategories).select(
        "ProductKey", "ProductName", "ProductCategoryKey"
    )
    joined = attach(counts, members, "ProductKey")
    ranked = top_k_per_group(
        joined, ["ProductCategoryKey"], [F.desc("total_sales"), F.asc("ProductKey")], k
    )
    return ranked.select(
        "ProductCategoryKey",
        F.col("rank").cast("int").alias("rank"),
        "ProductKey",
        "ProductName",
        "total_sales",
    )


def top_customers(sales: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most sales rows, ranked 1..k."""
    counts = count_rows_by(sales, "CustomerKey", "total_purchases")
    named = attach(counts, customers.select("CustomerKey", "FirstName", "LastName"), "CustomerKey")
    ranked = ranked_top_k(named, [F.desc("total_purchases"), F.asc("CustomerKey")], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "CustomerKey",
        "FirstName",
        "LastName",
        "total_purchases",
    )


def best_customer(sales: DataFrame, customers: DataFrame, k: int = 1) -> DataFrame:
    """The customer(s) with the most sales rows (k = 1 by default)."""
    return top_customers(sales, customers, k).drop("rank")


# --- value by month ---------------------------------------------------------


def monthly_subtotals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per SalesYear and order_month: joined rows and value rounded to cents."""
    totals = priced_totals(with_order_month(sales), products, ["SalesYear", "order_month"])
    return totals.select(
        "SalesYear", "order_month", "rows", round_money(F.col("ProductPrice")).alias("value")
    )


def value_by_year_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """List-price value and row count for each sales year and order month."""
    return monthly_subtotals(sales, products).select("SalesYear", "order_month", "rows", "value")


def combine_yearly_totals(partials: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add per-year rounded subtotals into all-year totals per ``keys``."""
    return partials.groupBy(*keys).agg(round_money(F.sum(value)).alias(name))


def monthly_value(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Value of each calendar month over all years, rounding each year first.

    Three yearly subtotals of 1.005 give 3.03, not 3.02: the yearly rounding is
    part of the definition.
    """
    return combine_yearly_totals(
        monthly_subtotals(sales, products), ["order_month"], "value", "total_value"
    )


def busiest_month(sales: DataFrame, products: DataFrame, k: int = 1) -> DataFrame:
    """The k months with the highest pooled value; ties by smaller month, NULL last."""
    order = [F.desc("total_value"), F.asc_nulls_last("order_month")]
    return top_k(monthly_value(sales, products), order, k)


def busiest_month_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each sales year, its month with the highest value."""
    order = [F.desc("value"), F.asc_nulls_last("order_month")]
    best = top_k_per_group(monthly_subtotals(sales, products), ["SalesYear"], order, 1)
    return best.select("SalesYear", "order_month", F.col("value").alias("total_value"))


def running_monthly_value(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly value within each year with the year's running total.

    The window holds at most twelve rows per year.
    """
    months = monthly_subtotals(sales, products).where(F.col("order_month").isNotNull())
    to_date = (
        Window.partitionBy("SalesYear")
        .orderBy("order_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.select(
        "SalesYear",
        "order_month",
        "value",
        round_money(F.sum("value").over(to_date)).alias("cumulative"),
    )


# --- value by territory -----------------------------------------------------


def territory_subtotals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per SalesYear and TerritoryKey (NULL its own group): rows and raw value."""
    return priced_totals(sales, products, ["SalesYear", "TerritoryKey"]).withColumnRenamed(
        "ProductPrice", "raw_value"
    )


def value_by_territory_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """List-price value and row count for each sales year and territory."""
    return territory_subtotals(sales, products).select(
        "SalesYear", "TerritoryKey", "rows", round_money(F.col("raw_value")).alias("value")
    )


def territory_average(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per year: territories with sales, rounded grand total and value per territory."""
    per_year = territory_subtotals(sales, products).groupBy("SalesYear").agg(
        F.count("TerritoryKey").alias("territories"),
        round_money(F.sum("raw_value")).alias("grand_total"),
    )
    threshold = rounded_ratio(F.col("grand_total"), F.col("territories"), 6)
    return per_year.select("SalesYear", "territories", "grand_total", threshold.alias("threshold"))


def at_least_average(
    totals: DataFrame, key: str, value: str, group_cols: list[str]
) -> DataFrame:
    """Rows of ``totals`` whose rounded ``value`` is at least their group's average.

    The average is the group's rounded total over its number of non-null
    ``key`` values (NULL keys add to the total but not to the count), compared
    exactly as ``rounded * count >= rounded_total``; a group without non-null
    keys keeps nothing. ``totals`` holds one row per group and key, so the
    per-group window sees already aggregated rows.
    """
    group = Window.partitionBy(*group_cols)
    rounded = round_money(F.col(value))
    placed = totals.select(
        "*",
        F.count(key).over(group).alias("_keys"),
        round_money(F.sum(value).over(group)).alias("_total"),
    )
    kept = placed.where((F.col("_keys") > 0) & (rounded * F.col("_keys") >= F.col("_total")))
    return kept.select(*group_cols, key, rounded.alias(value))


def top_territories_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per year, territories whose rounded value is at least the year's average.

    The average is the rounded grand total over the number of distinct non-null
    territories; ``total * territories >= grand_total`` compares it exactly.
    """
    kept = at_least_average(
        territory_subtotals(sales, products), "TerritoryKey", "raw_value", ["SalesYear"]
    )
    return kept.select("SalesYear", "TerritoryKey", F.col("raw_value").alias("total_value"))


def top_territories(sales: DataFrame, products: DataFrame, year: int = 2017) -> DataFrame:
    """Territories whose value in ``year`` is at least that year's average.

    Only the year's table counts, whatever its order dates say. Sorted by value.
    """
    one_year = sales.where(F.col("SalesYear") == F.lit(year))
    return (
        top_territories_by_year(one_year, products)
        .select("TerritoryKey", "total_value")
        .orderBy(F.desc("total_value"), F.asc_nulls_last("TerritoryKey"))
    )


def territory_rollup(sales: DataFrame, products: DataFrame, territories: DataFrame) -> DataFrame:
    """Per year, value rolled up region -> country -> territory group -> all.

    Sums are exact decimals at every level and rounded only at the end.
    """
    subtotals = territory_subtotals(sales, products)
    placed = subtotals.join(
        bounded_broadcast(territories.select("TerritoryKey", "TerritoryGroup", "Country", "Region")),
        "TerritoryKey",
    )
    rolled = placed.rollup("SalesYear", "TerritoryGroup", "Country", "Region").agg(
        F.sum("rows").alias("rows"),
        F.sum("raw_value").alias("raw_value"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "region")
        .when(F.col("_gid") == 1, "country")
        .when(F.col("_gid") == 3, "group")
        .when(F.col("_gid") == 7, "all")
    )
    return rolled.where(F.col("_gid") < 8).select(
        "SalesYear",
        level.alias("level"),
        "TerritoryGroup",
        "Country",
        "Region",
        "rows",
        round_money(F.col("raw_value")).alias("value"),
    )


# --- value by category ------------------------------------------------------


def category_year_summary(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per year and product category: order lines, units and list-price value."""
    priced = priced_totals(
        sales,
        products_with_category(products, subcategories),
        ["SalesYear"],
        product_keys=["ProductCategoryKey"],
        sum_cols=["OrderQuantity"],
    )
    named = priced.join(
        bounded_broadcast(categories.select("ProductCategoryKey", "CategoryName")),
        "ProductCategoryKey",
        "left",
    )
    return named.select(
        "SalesYear",
        "ProductCategoryKey",
        "CategoryName",
        "rows",
        F.col("OrderQuantity").cast("long").alias("units"),
        round_money(F.col("ProductPrice")).alias("value"),
    )


def gross_margin_by_category(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Per year and category: list value, list cost and their difference."""
    priced = priced_totals(
        sales,
        products_with_category(products, subcategories),
        ["SalesYear"],
        product_keys=["ProductCategoryKey"],
        money_cols=["ProductPrice", "ProductCost"],
    )
    value = round_money(F.col("ProductPrice"))
    cost = round_money(F.col("ProductCost"))
    return priced.select(
        "SalesYear",
        "ProductCategoryKey",
        value.alias("value"),
        cost.alias("cost"),
        (value - cost).cast("decimal(38,2)").alias("margin"),
    )


# --- counts per key ---------------------------------------------------------


def _rows_per_year(sales: DataFrame, key: str) -> DataFrame:
    per_year = [F.count_if(F.col("SalesYear") == F.lit(y)).alias(f"rows_{y}") for y in SALES_YEARS]
    counts = sales.where(F.col(key).isNotNull()).groupBy(key).agg(*per_year)
    total = sum((F.col(f"rows_{y}") for y in SALES_YEARS[1:]), F.col(f"rows_{SALES_YEARS[0]}"))
    return counts.withColumn("total_rows", total)


def product_sales_counts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows per product key by year and in total, flagging unknown keys."""
    counts = _rows_per_year(sales, "ProductKey")
    known = products.select("ProductKey").distinct().withColumn("_known", F.lit(True))
    flagged = counts.join(known, "ProductKey", "left")
    return flagged.select(
        "ProductKey",
        *[f"rows_{y}" for y in SALES_YEARS],
        "total_rows",
        F.coalesce("_known", F.lit(False)).alias("in_catalog"),
    )


def customer_sales_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales rows per customer key by year and in total, flagging unknown keys."""
    counts = _rows_per_year(sales, "CustomerKey")
    known = customers.select("CustomerKey").distinct().withColumn("_known", F.lit(True))
    flagged = counts.join(known, "CustomerKey", "left")
    return flagged.select(
        "CustomerKey",
        *[f"rows_{y}" for y in SALES_YEARS],
        "total_rows",
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def category_growth(sales: DataFrame, products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Per category and sales year: value, the previous year's value and the change.

    ``growth`` is value minus the previous year's value (NULL where the category
    had no sales in that year) and ``growth_pct`` that change as a percentage of the previous
    year, rounded to 2 decimals (NULL when the previous value is 0). The window
    per category sees one row per sales year.
    """
    priced = priced_totals(
        sales,
        products_with_category(products, subcategories),
        ["SalesYear"],
        product_keys=["ProductCategoryKey"],
    )
    value = round_money(F.col("ProductPrice"))
    yearly = priced.select("ProductCategoryKey", "SalesYear", value.alias("value"))
    by_year = Window.partitionBy("ProductCategoryKey").orderBy("SalesYear")
    year_before = F.lag("SalesYear").over(by_year) == F.col("SalesYear") - 1
    before = F.when(year_before, F.lag("value").over(by_year))
    placed = yearly.withColumn("previous_value", before)
    change = (F.col("value") - F.col("previous_value")).cast("decimal(38,2)")
    pct = rounded_ratio(change * 100, F.col("previous_value"), 2)
    return placed.select(
        "ProductCategoryKey", "SalesYear", "value", "previous_value",
        change.alias("growth"), pct.alias("growth_pct"),
    )


def category_share_by_territory(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Per sales year and territory: each category's value and share of the total.

    ``share`` is the category's value over the territory's yearly value (both
    rounded to cents), as a fraction rounded to 4 decimals; the window per
    territory and year sees one row per category. Sales of products without a known
    category belong to the territory's value too and have a row with a NULL category.
    """
    categories = subcategories.select("ProductSubcategoryKey", "ProductCategoryKey")
    priced = priced_totals(
        sales,
        products.join(bounded_broadcast(categories), "ProductSubcategoryKey", "left"),
        ["SalesYear", "TerritoryKey"],
        product_keys=["ProductCategoryKey"],
    )
    value = round_money(F.col("ProductPrice"))
    rows = priced.select("SalesYear", "TerritoryKey", "ProductCategoryKey", value.alias("value"))
    total = F.sum("value").over(Window.partitionBy("SalesYear", "TerritoryKey"))
    share = rounded_ratio(F.col("value"), total, 4)
    return rows.select("SalesYear", "TerritoryKey", "ProductCategoryKey", "value", share.alias("share"))


def subcategory_year_summary(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Per sales year and product subcategory: order lines, units and list-price value.

    Rows need the product and its subcategory row; the subcategory's name and
    category come from that row.
    """
    named = products.join(
        bounded_broadcast(
            subcategories.select("ProductSubcategoryKey", "SubcategoryName", "ProductCategoryKey")
        ),
        "ProductSubcategoryKey",
    )
    priced = priced_totals(
        sales,
        named,
        ["SalesYear"],
        product_keys=["ProductSubcategoryKey", "SubcategoryName", "ProductCategoryKey"],
        sum_cols=["OrderQuantity"],
    )
    return priced.select(
        "SalesYear",
        "ProductSubcategoryKey",
        "SubcategoryName",
        "ProductCategoryKey",
        "rows",
        F.col("OrderQuantity").cast("long").alias("units"),
        round_money(F.col("ProductPrice")).alias("value"),
    )
