"""Approximate views within their stated bounds; models by held-out checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from ledgerline.schemas import PRODUCT_CHANGES, SALES_YEARS
from ledgerline.sources.files import export_json, read_change_requests


def test_change_request_reader_quarantines_bad_lines(spark, workdir):
    ts = dt.datetime(2026, 3, 1, 12, 30, 5, 123456)
    rows = [
        (1, ts, "admin", "insert", None, '{"ProductName": "X"}'),
        (2, ts, None, "delete", 5, None),
        (3, ts, "ops", "update", 7, "  padded  "),
    ]
    export_json(spark.createDataFrame(rows, PRODUCT_CHANGES), f"{workdir}/good")
    # Made-up unreadable lines for the test.
    good = '{"change_id": 6, "op": "delete"}'
    broken = ['{"change_id": 4', "[1, 2]", '{"change_id": "five"}', f"{good} trailing", f"{good} {good}"]
    spark.createDataFrame([(b,) for b in broken], "value string").write.text(f"{workdir}/bad")
    readable, quarantined = read_change_requests(spark, f"{workdir}/*")
    assert sorted(map(tuple, readable.collect())) == sorted(rows)
    assert sorted(r["raw_line"] for r in quarantined.collect()) == sorted(broken)
