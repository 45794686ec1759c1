"""Size-checked broadcasts and salted joins give the same rows as a plain join."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators.joins import at_most, attach, hot_keys, salted_join
from ledgerline.plans.sales import SALES_ROW
from ledgerline.sources.tables import Tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_at_most(spark):
    df = spark.range(10)
    assert at_most(df, 10)
    assert not at_most(df, 9)


def test_salted_join_with_a_hot_key(spark):
    # One key holds a third of the fact rows; some keys are null or unknown.
    fact_rows = [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 50)) for i in range(3000)]
    fact = spark.createDataFrame(fact_rows, "row_id long, k long")
    dim = spark.createDataFrame([(k, f"name-{k}") for k in range(1, 40)], "k long, name string")
    assert 7 in hot_keys(fact, "k", 0.01)
    for how in ("inner", "left"):
        plain = fact.join(dim, "k", how).select("row_id", "k", "name")
        salted = salted_join(fact, dim, "k", how, ["row_id"], buckets=16).select("row_id", "k", "name")
        assert _rows(salted) == _rows(plain)


def test_attach_without_broadcast_matches_broadcast(spark, odd):
    t = Tables(spark, odd)
    sales = t.sales()
    prices = t.products.select("ProductKey", "ProductName", "ProductPrice")
    columns = ["SalesYear", "OrderNumber", "OrderLineItem", "ProductKey", "ProductName", "ProductPrice"]
    broadcast = attach(sales, prices, "ProductKey", "left").select(*columns)
    salted = attach(sales, prices, "ProductKey", "left", max_rows=0, salt_cols=SALES_ROW).select(*columns)
    assert _rows(salted) == _rows(broadcast)
    assert salted.where(F.col("ProductKey") == 12).count() > 0


def test_wide_dimensions_are_not_broadcast(spark):
    from ledgerline.operators.joins import fits

    texts = spark.createDataFrame([("é" * 10,), (None,)], "name string")
    assert fits(texts, 2, 20) and not fits(texts, 2, 19) and not fits(texts, 1, 20)
    assert fits(texts.limit(0), 0, 0)


def test_numbering_with_sparse_and_grouped_keys(spark):
    from ledgerline.operators.numbering import number_by_unique_key

    # Made-up sparse keys spread over the whole 64-bit range, in two groups.
    keys = [(-(2**62) + i * 7919 * 10**12, i % 2) for i in range(500)]
    keys += [(2**63 - 1, 0), (-(2**63), 0), (0, 1)]
    df = spark.createDataFrame(keys, "k long, g int")
    got = {(r["g"], r["k"]): r["n"] for r in number_by_unique_key(df, "k", "n", 1, ["g"], 64).collect()}
    want = {}
    for g in (0, 1):
        for i, k in enumerate(sorted(k for k, gg in keys if gg == g)):
            want[(g, k)] = i + 1
    assert got == want
    flat = {r["k"]: r["n"] for r in number_by_unique_key(df, "k", "n", 10, max_buckets=8).collect()}
    assert flat == {k: i + 10 for i, k in enumerate(sorted(k for k, _ in keys))}
