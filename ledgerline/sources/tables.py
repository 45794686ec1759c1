"""Readers for the catalog and sales tables, always with declared schemas.

Each table is a Parquet file or folder named ``<table>.parquet`` inside a data
folder. The three yearly sales tables are read separately and tagged with their
year, so a query over one year never opens the other years' files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """Every catalog row and column, typed by the declared product schema."""
    return spark.read.schema(schemas.PRODUCTS).parquet(path)


def check_years(years: Iterable[int]) -> list[int]:
    chosen = sorted(set(int(y) for y in years))
    unknown = [y for y in chosen if y not in schemas.SALES_YEARS]
    if unknown:
        raise ValueError(f"no sales table for years {unknown}; known: {schemas.SALES_YEARS}")
    return chosen


def tag_year(df: DataFrame, year: int) -> DataFrame:
    """Put the table's year in front of the stored sales columns."""
    return df.select(F.lit(year).cast("int").alias("SalesYear"), *schemas.SALES_COLUMNS)


def union_years(tables: dict[int, DataFrame]) -> DataFrame:
    """UNION ALL of yearly tables, each tagged with its year; duplicates are kept."""
    if not tables:
        raise ValueError("at least one yearly table is required")
    tagged = [tag_year(df, year) for year, df in sorted(tables.items())]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def scan_sales(
    spark: SparkSession, data_dir: str, years: Iterable[int] = schemas.SALES_YEARS
) -> DataFrame:
    """The chosen yearly sales tables as one table with a ``SalesYear`` column.

    Only the chosen years' files are opened.
    """
    chosen = check_years(years)
    return union_years({y: read_table(spark, data_dir, f"sales_{y}") for y in chosen})


class Tables:
    """The named tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def sales(self, years: Iterable[int] = schemas.SALES_YEARS) -> DataFrame:
        return scan_sales(self.spark, self.data_dir, years)

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def subcategories(self) -> DataFrame:
        return self.table("product_subcategories")

    @property
    def categories(self) -> DataFrame:
        return self.table("product_categories")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def territories(self) -> DataFrame:
        return self.table("territories")

    @property
    def users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def changes(self) -> DataFrame:
        return self.table("product_changes")
