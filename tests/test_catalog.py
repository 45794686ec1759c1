"""Catalog search, sort, paging, export and snapshots."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerline.schemas import PRODUCT_COLUMNS, PRODUCTS
from ledgerline.sources import files
from ledgerline.sources.tables import Tables


def _products(spark, rows):
    full = []
    for key, name, price in rows:
        full.append((key, 1, "SKU", name, "m", "d", "c", "s", "U", Decimal("1"), price))
    return spark.createDataFrame(full, PRODUCTS)


def _keys(df):
    return [r["ProductKey"] for r in df.collect()]


def test_json_export_round_trip(spark, odd, workdir):
    products = Tables(spark, odd).products
    files.export_json(products, workdir)
    back = files.read_json_lines(spark, workdir, PRODUCTS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, products.collect()))
    with pytest.raises(Exception):
        files.export_json(products, workdir)
    lines = [r["value"] for r in spark.read.text(workdir).collect()]
    colourless = products.where("ProductColor is null").count()
    assert sum('"ProductColor":null' in x for x in lines) == colourless > 0


def test_snapshot_versions(spark, sf0001, workdir):
    products = Tables(spark, sf0001).products
    versions = files.CatalogVersions(spark, workdir)
    first = versions.publish(products, label="one")
    second = versions.publish(products.where("ProductKey % 2 = 0"), label="two")
    assert versions.read(first).count() == products.count()
    assert versions.read().count() == versions.read(second).count()
    assert versions.latest()["version"] == 2
    assert set(versions.read().columns) == set(PRODUCT_COLUMNS)


def test_a_failed_write_leaves_the_last_version(spark, sf0001, workdir):
    products = Tables(spark, sf0001).products
    versions = files.CatalogVersions(spark, workdir)
    versions.publish(products, label="sound")
    # Some rows are written before the last one fails.
    broken = F.when(F.col("ProductKey") == products.agg({"ProductKey": "max"}).first()[0], F.raise_error(F.lit("stop")))
    with pytest.raises(Exception, match="stop"):
        versions.publish(products.withColumn("ModelName", broken.otherwise("x")), label="broken")
    assert [x["label"] for x in versions.log()] == ["sound"]
    assert sorted(map(tuple, versions.read().collect())) == sorted(map(tuple, products.collect()))


def _python_like(value, text):
    """Plain-Python reading of the search rule: '%text%' under SQL LIKE, folded."""
    import re
    import unicodedata

    def fold(s):
        out = []
        for ch in s.lower():
            nfd = unicodedata.normalize("NFD", ch)
            base = nfd[0]
            if (
                len(nfd) > 1
                and "LATIN" in unicodedata.name(ch, "")
                and all(unicodedata.combining(c) for c in nfd[1:])
            ):
                out.append(base)
            else:
                out.append(ch)
        return "".join(out)

    if value is None:
        return False
    pattern, i, t = [], 0, fold(text)
    while i < len(t):
        ch = t[i]
        if ch == "\\" and i + 1 < len(t):
            pattern.append(re.escape(t[i + 1]))
            i += 2
            continue
        pattern.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch(".*" + "".join(pattern) + ".*", fold(value), re.DOTALL) is not None
