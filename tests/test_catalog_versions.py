"""Catalog differences, restated value, returning customers and the stored sales mart."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import reports as report_jobs
from ledgerline.operators import joins
from ledgerline.plans.changes import ChangeBatch
from ledgerline.plans.returning import returning_customers
from ledgerline.plans.versions import apply_diff, catalog_diff, restated_sales_value
from ledgerline.schemas import PRODUCT_COLUMNS, PRODUCT_FIELDS, PRODUCTS, SALES
from ledgerline.sources.tables import Tables, union_years


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def batch(spark, odd):
    t = Tables(spark, odd)
    return ChangeBatch(t.products, t.changes, t.users)


def test_differences_equal_a_row_by_row_comparison(batch):
    old, new = ({r[0]: r for r in df.select(*PRODUCT_COLUMNS).collect()} for df in (batch.products, batch.catalog))
    want = Counter()
    for key in old.keys() | new.keys():
        fields = [x for x in sorted(PRODUCT_FIELDS) if key in old and key in new and old[key][x] != new[key][x]]
        change = "added" if key not in old else "removed" if key not in new else "changed"
        if change != "changed" or fields:
            want[key, change, tuple(fields), *(new[key][1:] if key in new else [None] * 10)] += 1
    diff = catalog_diff(batch.products, batch.catalog)
    assert Counter((k, c, tuple(f), *x) for k, c, f, *x in diff.collect()) == want
    assert {change for _, change, *_ in want} == {"added", "removed", "changed"}
    assert _rows(apply_diff(batch.products, diff)) == _rows(batch.catalog)
    assert catalog_diff(batch.catalog, batch.catalog).count() == 0


def test_null_differs_from_empty_text(spark):
    old = spark.createDataFrame([(1, *[None] * 10), (2, *[None] * 10)], PRODUCTS)
    new = old.withColumn("ModelName", F.when(F.col("ProductKey") == 1, ""))
    assert [tuple(x)[:3] for x in catalog_diff(old, new).collect()] == [(1, "changed", ["ModelName"])]


def test_restated_value_equals_a_row_by_row_sum(spark, odd, batch):
    t = Tables(spark, odd)
    categories = {r["ProductSubcategoryKey"]: r["ProductCategoryKey"] for r in t.subcategories.collect()}
    versions = [{r["ProductKey"]: r for r in df.collect()} for df in (batch.products, batch.catalog)]
    totals = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for sale in t.sales().collect():
        for side, products in enumerate(versions):
            product = products.get(sale["ProductKey"])
            if product is not None:
                total = totals[sale["SalesYear"], categories.get(product["ProductSubcategoryKey"])]
                total[2 * side] += 1
                total[2 * side + 1] += product["ProductPrice"] or 0

    def cents(x):
        return x.quantize(Decimal("0.01"), ROUND_HALF_UP)

    want = Counter((*k, a, cents(b), c, cents(d)) for k, (a, b, c, d) in totals.items())
    assert _rows(restated_sales_value(t.sales(), batch.products, batch.catalog, t.subcategories)) == want
    same = restated_sales_value(t.sales(), batch.products, batch.products, t.subcategories)
    assert same.where("rows_before != rows_after or value_before != value_after").count() == 0


def test_probabilities_rank_customers_and_ignore_the_year_itself(spark, sf001):
    t = Tables(spark, sf001)
    got = {r[0]: r[1] for r in returning_customers(t.sales(), t.customers, 2017).collect()}
    earlier = dict(t.sales([2015, 2016]).where("CustomerKey is not null").groupBy("CustomerKey").count().collect())
    known = {r[0] for r in t.customers.select("CustomerKey").collect()}
    assert got.keys() == earlier.keys() & known
    assert all(0 <= x <= 1 for x in got.values())
    back = {r[0] for r in t.sales([2017]).select("CustomerKey").distinct().collect()}

    def area(scores):
        """Chance that someone who came back scores above someone who did not."""
        yes, no = ([scores[x] for x in got if (x in back) == side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert area(got) >= area(earlier) - 0.05
    without = returning_customers(t.sales([2015, 2016]), t.customers, 2017)
    assert {r[0]: r[1] for r in without.collect()} == pytest.approx(got)
    assert returning_customers(t.sales(), t.customers, 2018).count() >= len(got)


def test_probabilities_without_two_kinds_of_customers(spark):
    # Made up: one customer, who came back in 2016, and nobody before that.
    rows = [("1/1/2015", "A", 1, 1, 7, 1, 1)]
    tables = {y: spark.createDataFrame(rows, SALES) for y in (2015, 2016)}
    customers = spark.createDataFrame([(7,), (8,)], "CustomerKey long")
    assert [tuple(x) for x in returning_customers(union_years(tables), customers, 2017).collect()] == [(7, 2 / 3)]
    assert [tuple(x) for x in returning_customers(union_years(tables), customers, 2016).collect()] == [(7, 1 / 2)]
    assert returning_customers(union_years(tables).limit(0), customers, 2017).count() == 0
    with pytest.raises(ValueError):
        returning_customers(union_years(tables), customers, 2015)


def test_mart_parts_sound_lines_from_faulty_ones(spark, odd, workdir):
    whole = report_jobs.sales_mart(spark, odd, workdir)
    sound = spark.read.parquet(f"{workdir}/part=lines")
    faulty = spark.read.parquet(f"{workdir}/part=quarantine")
    assert sound.where("size(problems) > 0").count() == 0 and sound.count() > 0
    assert faulty.where("size(problems) = 0").count() == 0 and faulty.count() > 0
    assert sound.count() + faulty.count() == whole.count()
    assert "SalesYear" in sound.columns


def test_mart_with_many_products_looks_for_hot_keys_in_the_stored_sales(spark, odd, monkeypatch):
    """The lines are joined already by then, and would be joined again just to look."""

    def lines():
        return _rows(report_jobs.sales_mart(spark, odd).withColumn("problems", F.array_join("problems", ",")))

    want = lines()
    searched = []
    find = joins.hot_keys

    def hot_keys(fact, *args):
        searched.append(fact.columns)
        return find(fact, *args)

    monkeypatch.setattr(joins, "hot_keys", hot_keys)
    monkeypatch.setattr(joins, "fits", lambda df, *args: False)
    assert lines() == want
    assert searched == [Tables(spark, odd).sales().columns] * 3
