"""The application log and SQL dumps survive a round trip, wherever Spark cuts the files.

All entries and texts here are made up.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.plans.changes import ChangeBatch
from ledgerline.sources.app_log import ingest_app_log

ODD_TEXTS = ["a'b", 'say "x"', "back\\slash\\", "two\nlines\r\n", "),(1,';", "NULL", "", None, " é ", "-- no\n-- comment';", "\\'"]


@pytest.fixture(params=[200, 1 << 27])
def split_size(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(x) for x in names]
    for name, value in zip(names, (request.param, 1), strict=True):
        spark.conf.set(name, str(value))
    yield request.param
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def _land(spark, text, path):
    """A single file that holds exactly ``text``."""
    lines = spark.createDataFrame([(text,)], "value string").coalesce(1)
    lines.write.option("lineSep", "\n").text(path)


def _product(name):
    texts = {x: "x" for x in schemas.PRODUCT_TEXT_FIELDS} | {"ProductName": name}
    fields = {"ProductSubcategoryKey": 7, **texts, "ProductCost": 1.5, "ProductPrice": 20.25}
    return [fields[x] for x in schemas.PRODUCT_FIELDS]


def test_log_entries_come_back_exactly(spark, workdir, split_size):
    names = [x for x in ODD_TEXTS if x is not None] * 5
    time = "2026-03-01 09:05:07,123"
    want, lines, others = [], ["left over from an older file"], ["left over from an older file"]
    when = dt.datetime(2026, 3, 1, 9, 5, 7, 123000)
    nothing = [None] * 10
    for i, name in enumerate(names):
        product = _product(name)
        shown = " ".join(f"{k}={v!r}" for k, v in zip(schemas.PRODUCT_FIELDS, product, strict=True))
        typed = [Decimal(str(x)) if isinstance(x, float) else x for x in product]
        user = f"user: {i}\nof two lines"
        lines += [
            f"{time} - INFO - Product added by user {user}: {shown}",
            f"{time} - INFO - Product with id {i} updated by user {user}: {shown}",
            f"{time} - ERROR - Failed to add product: too long\nby far by user {user}",
            f"{time} - WARNING - Product with id {i} not found for deletion by user {user}",
            f"{time} - INFO - started {i}\n\n  with details",
        ]
        others.append(f"{time} - INFO - started {i}\n\n  with details")
        want += [
            (when, "INFO", user, "insert", "inserted", None, *typed),
            (when, "INFO", user, "update", "updated", i, *typed),
            (when, "ERROR", user, "insert", "constraint_violation", None, *nothing),
            (when, "WARNING", user, "delete", "not_found", i, *nothing),
        ]
    _land(spark, "\n".join(lines), f"{workdir}/log")
    got = ingest_app_log(spark, f"{workdir}/log", f"{workdir}/out")
    assert Counter(map(tuple, got.collect())) == Counter(want)
    aside = spark.read.parquet(f"{workdir}/out/others")
    # The file ends with a line break, which belongs to its last entry.
    assert Counter(x[0].rstrip("\n") for x in aside.collect()) == Counter(others)
