"""Building blocks over the sales fact.

Sales value is the current list price of the product, once per sales row
(quantity plays no part), summed in DECIMAL and rounded to cents per group.

``priced_totals`` is the workhorse. When the product prices provably fit a
broadcast it prices rows in the scan; otherwise it first counts sales rows per
group and product - a partial aggregation that collapses even a product holding
a third of all rows before any shuffle - and only then joins the prices, so the
shuffled join sees at most one row per group and product instead of one per sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ledgerline.functions.dates import order_month, parse_order_date
from ledgerline.functions.money import sum_or_zero
from ledgerline.operators.joins import BROADCAST_MAX_ROWS, at_most, attach, bounded_broadcast
from ledgerline.schemas import SALES, SALES_COLUMNS
from ledgerline.session import unsorted_writes

# Columns that identify a stored sales row, hashed to salt hot join keys.
SALES_ROW = ["SalesYear", *SALES_COLUMNS]

# Layout of the consolidated table: stored columns, parsed date, year partition.
CONSOLIDATED = StructType(
    list(SALES.fields)
    + [StructField("order_date", DateType()), StructField("SalesYear", IntegerType())]
)


def with_order_month(sales: DataFrame) -> DataFrame:
    """Add ``order_month`` (1..12, NULL for missing or unreadable dates)."""
    return sales.withColumn("order_month", order_month("OrderDate"))


def with_order_date(sales: DataFrame) -> DataFrame:
    """Add ``order_date`` (DATE, NULL for missing or unreadable dates)."""
    return sales.withColumn("order_date", parse_order_date("OrderDate"))


def products_with_category(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Products whose subcategory exists, with its ``ProductCategoryKey``."""
    categories_of = subcategories.select("ProductSubcategoryKey", "ProductCategoryKey")
    return products.join(bounded_broadcast(categories_of), "ProductSubcategoryKey")


def priced_totals(
    sales: DataFrame,
    products: DataFrame,
    keys: Sequence[str],
    product_keys: Sequence[str] = (),
    money_cols: Sequence[str] = ("ProductPrice",),
    sum_cols: Sequence[str] = (),
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per group: sales rows whose product exists, and their summed list money.

    ``keys`` are sales columns and ``product_keys`` product columns to group by.
    Each of ``money_cols`` (product money columns) is summed once per sales row,
    NULL adding nothing; each of ``sum_cols`` (sales columns) is summed as is.
    Output: keys, product_keys, ``rows``, the sum columns and the money columns
    (unrounded).

    When the product side provably fits a broadcast, sales rows are priced in
    the scan and aggregated once. Otherwise sales are first counted per group
    and product (partial aggregation collapses hot products inside each task)
    and only those counts are shuffled to the join.
    """
    dim = products.select("ProductKey", *product_keys, *money_cols)
    rows = sales.where(F.col("ProductKey").isNotNull())
    if at_most(dim, max_broadcast_rows):
        priced = rows.join(F.broadcast(dim), "ProductKey")
        return priced.groupBy(*keys, *product_keys).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.sum(c).alias(c) for c in sum_cols],
            *[sum_or_zero(F.col(m)).alias(m) for m in money_cols],
        )
    counted = rows.groupBy(*keys, "ProductKey").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sum_cols],
    )
    joined = counted.join(dim, "ProductKey")
    return joined.groupBy(*keys, *product_keys).agg(
        F.sum("_rows").alias("rows"),
        *[F.sum(f"_sum_{c}").alias(c) for c in sum_cols],
        *[sum_or_zero(F.col("_rows") * F.col(m)).alias(m) for m in money_cols],
    )


def count_rows_by(sales: DataFrame, key: str, name: str) -> DataFrame:
    """Sales rows per non-null ``key`` (a row stored twice counts twice)."""
    return sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales row whose product exists, with its name and current price."""
    dim = products.select("ProductKey", "ProductName", "ProductPrice")
    joined = attach(
        sales.where(F.col("ProductKey").isNotNull()), dim, "ProductKey", salt_cols=SALES_ROW
    )
    return joined.select(
        "SalesYear",
        "OrderNumber",
        "OrderLineItem",
        "ProductKey",
        "ProductName",
        "ProductPrice",
        "CustomerKey",
        "TerritoryKey",
    )


def sales_with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sales row whose customer exists, with the customer's stored name."""
    dim = customers.select("CustomerKey", "FirstName", "LastName")
    joined = attach(
        sales.where(F.col("CustomerKey").isNotNull()), dim, "CustomerKey", salt_cols=SALES_ROW
    )
    return joined.select(
        "SalesYear",
        "OrderNumber",
        "OrderLineItem",
        "CustomerKey",
        "FirstName",
        "LastName",
        "ProductKey",
    )


def consolidate_sales(sales: DataFrame) -> DataFrame:
    """The yearly tables as one table with the parsed ``order_date``."""
    return with_order_date(sales)


def write_consolidated(sales: DataFrame, path: str) -> None:
    """Write the consolidated sales as one table partitioned by ``SalesYear``.

    No repartition by year: with three years that would funnel the whole table
    through three tasks. Each input split comes from one yearly table, so every
    task already writes into a single year folder. Fails if ``path`` exists.
    """
    with unsorted_writes(sales.sparkSession):
        (
            consolidate_sales(sales)
            .write.mode("errorifexists")
            .partitionBy("SalesYear")
            .parquet(path)
        )


CONSOLIDATED_COLUMNS = ["SalesYear", *SALES_COLUMNS, "order_date"]


def read_consolidated(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """Read the year-partitioned sales table; a year filter prunes partitions."""
    df = spark.read.schema(CONSOLIDATED).parquet(path)
    if years is not None:
        df = df.where(F.col("SalesYear").isin(list(years)))
    return df.select(*CONSOLIDATED_COLUMNS)
