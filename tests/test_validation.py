"""Typing of change-request bodies and screening of their senders.

Bodies and user names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerline.plans.validation import screen_changes, validate_changes
from ledgerline.schemas import PRODUCT_CHANGES

GOOD = {
    "ProductSubcategoryKey": 22,
    "ProductSKU": "TN-77",
    "ProductName": "Tern Jersey, L",
    "ModelName": "Tern",
    "ProductDescription": "Dries fast",
    "ProductColor": "Teal",
    "ProductSize": "L",
    "ProductStyle": "W",
    "ProductCost": 12.75,
    "ProductPrice": 39.50,
}


def _with(**overrides):
    body = dict(GOOD)
    for key, value in overrides.items():
        if value is ...:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body)


def _validate(spark, bodies):
    ts = dt.datetime(2026, 3, 1)
    rows = [(i, ts, "admin", "insert", None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, PRODUCT_CHANGES)
    return {r["change_id"]: r for r in validate_changes(df).collect()}


def test_body_typing(spark):
    bodies = [
        _with(),
        _with(ProductSubcategoryKey="7"),
        _with(ProductSubcategoryKey=1.5),
        _with(ProductSubcategoryKey=True),
        _with(ProductSubcategoryKey=3.0),
        _with(ProductSKU=5),
        _with(ProductPrice=-1),
        _with(ProductPrice="19.99"),
        _with(ProductPrice="call us"),
        _with(ProductColor=None),
        _with(ProductName=...),
        json.dumps([GOOD]),
        "{not json",
        None,
        "  " + _with() + "  ",
        _with(ProductCost=0.12345),
        _with(productname="lower case name", ProductName=...),
        _with(Discount=0.1),
        _with(ProductStyle="ABCDE"),
        _with() + " " + _with(),
        _with() + "," + _with(),
        _with() + "], [" + _with(),
        _with() + "}",
        _with(Sizes=[{"a": [1]}]),
    ]
    got = _validate(spark, bodies)
    assert got[0]["valid"] and got[0]["errors"] == []
    assert got[0]["ProductPrice"] == Decimal("39.5000")
    assert got[1]["valid"] and got[1]["ProductSubcategoryKey"] == 7
    assert not got[2]["valid"] and got[2]["errors"] == ["ProductSubcategoryKey"]
    assert got[2]["ProductSubcategoryKey"] is None
    assert got[3]["valid"] and got[3]["ProductSubcategoryKey"] == 1
    assert got[4]["valid"] and got[4]["ProductSubcategoryKey"] == 3
    assert got[5]["errors"] == ["ProductSKU"]
    assert got[6]["valid"] and got[6]["ProductPrice"] == Decimal("-1.0000")
    assert got[7]["valid"] and got[7]["ProductPrice"] == Decimal("19.9900")
    assert got[8]["errors"] == ["ProductPrice"]
    assert got[9]["errors"] == ["ProductColor"]
    assert got[10]["errors"] == ["ProductName"]
    assert got[11]["errors"] == ["body"]
    assert got[12]["errors"] == ["body"]
    assert got[13]["errors"] == ["body"]
    assert got[14]["valid"]
    assert got[15]["ProductCost"] == Decimal("0.1235")
    assert got[16]["errors"] == ["ProductName"]
    assert got[17]["valid"]
    assert [got[i]["errors"] for i in range(19, 24)] == [["body"]] * 4 + [[]]
    # Length limits are not validation: a five-character style is a valid body.
    assert got[18]["valid"] and got[18]["ProductStyle"] == "ABCDE"


def test_errors_are_sorted(spark):
    got = _validate(spark, [_with(ProductSize=..., ProductCost="x", ModelName=3)])
    assert got[0]["errors"] == ["ModelName", "ProductCost", "ProductSize"]


def test_screening(spark):
    ts = dt.datetime(2026, 3, 1)
    users = spark.createDataFrame(
        [
            ("admin", "admin", False),
            ("Admin", "viewer", False),
            ("off", "admin", True),
            ("maybe", "admin", None),
            ("padded", "admin ", False),
            ("élodie", "admin", None),
        ],
        "username string, role string, disabled boolean",
    )
    names = ["admin", "Admin", "off", "maybe", "padded", "élodie", "elodie", "admin ", None, ""]
    changes = spark.createDataFrame(
        [(i, ts, n, "delete", 1, None) for i, n in enumerate(names)], PRODUCT_CHANGES
    )
    got = {r["change_id"]: r["access"] for r in screen_changes(changes, users).collect()}
    assert [got[i] for i in range(len(names))] == [
        "ok",
        "forbidden",
        "inactive_user",
        "ok",
        "forbidden",
        "ok",
        "unknown_user",
        "unknown_user",
        "unknown_user",
        "unknown_user",
    ]
