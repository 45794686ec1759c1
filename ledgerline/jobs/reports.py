"""Ready-to-run sales reports: each takes a session and a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import customers, mart, reports, sales
from ledgerline.schemas import SALES_YEARS
from ledgerline.session import fresh_path
from ledgerline.sources.tables import Tables


def top_products(spark: SparkSession, data_dir: str, category: int = 1, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.top_products(t.sales(), t.products, t.subcategories, category, k)


def top_products_all_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.top_products_all_categories(t.sales(), t.products, t.subcategories, k)


def best_customer(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.best_customer(t.sales(), t.customers, k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.top_customers(t.sales(), t.customers, k)


def busiest_month(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.busiest_month(t.sales(), t.products, k)


def monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.monthly_value(t.sales(), t.products)


def busiest_month_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.busiest_month_by_year(t.sales(), t.products)


def running_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.running_monthly_value(t.sales(), t.products)


def value_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.value_by_year_month(t.sales(), t.products)


def value_by_territory_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.value_by_territory_year(t.sales(), t.products)


def top_territories(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.top_territories(t.sales([year]), t.products, year)


def top_territories_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.top_territories_by_year(t.sales(), t.products)


def territory_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.territory_average(t.sales(), t.products)


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.territory_rollup(t.sales(), t.products, t.territories)


def category_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.category_year_summary(t.sales(), t.products, t.subcategories, t.categories)


def gross_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.gross_margin_by_category(t.sales(), t.products, t.subcategories)


def product_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.product_sales_counts(t.sales(), t.products)


def customer_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.customer_sales_counts(t.sales(), t.customers)


def scan_sales(
    spark: SparkSession, data_dir: str, years: Iterable[int] = SALES_YEARS
) -> DataFrame:
    return Tables(spark, data_dir).sales(years)


def consolidate_sales(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the year-partitioned sales table with parsed dates and read it back."""
    target = path or fresh_path(spark, "sales")
    sales.write_consolidated(Tables(spark, data_dir).sales(), target)
    return sales.read_consolidated(spark, target)


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.sales_with_products(t.sales(), t.products)


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.sales_with_customers(t.sales(), t.customers)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_summary(t.sales(), t.customers, t.products)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.order_totals(t.sales(), t.products)


def product_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return customers.product_pairs(Tables(spark, data_dir).sales(), k)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customers(Tables(spark, data_dir).sales())


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_customers_by_month(Tables(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(Tables(spark, data_dir).sales())


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.category_growth(t.sales(), t.products, t.subcategories)


def category_share_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.category_share_by_territory(t.sales(), t.products, t.subcategories)


def subcategory_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.subcategory_year_summary(t.sales(), t.products, t.subcategories)


def sales_mart(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write sound and faulty order lines as two tables and return the lines of both."""
    t = Tables(spark, data_dir)
    lines = mart.sales_mart(
        t.sales(), t.products, t.subcategories, t.categories, t.customers, t.territories
    )
    path = path or fresh_path(spark, "sales-mart")
    mart.write_mart(lines, path)
    return mart.read_mart(spark, path)
