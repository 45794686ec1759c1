"""The set-based change batch equals a request-by-request sequential model.

The sequential model replays the requests in change_id order over a Python dict
of live products, using the per-request checks (access, validity, length) that
Spark computed; those checks are tested separately in test_validation.py.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import changes as jobs
from ledgerline.plans.changes import (
    ChangeBatch,
    apply_in_daily_batches,
    change_day,
    delete_products,
    insert_products,
    lost_updates,
    review_requests,
    update_products,
)
from ledgerline.schemas import BATCH_OUTCOMES, OUTCOMES, PRODUCT_COLUMNS, PRODUCT_FIELDS
from ledgerline.sources.files import CatalogVersions
from ledgerline.sources.tables import Tables


def sequential_model(products, reviewed, next_key=None, order=lambda r: r["change_id"], stop=None):
    """Apply requests one at a time; return (statuses, final catalog, next key).

    ``stop`` ends the replay before the first request for which it is true.
    """
    live = {row["ProductKey"]: tuple(row[c] for c in PRODUCT_FIELDS) for row in products}
    key = next_key if next_key is not None else (max(live, default=0) + 1)
    statuses = {}
    for req in sorted(reviewed, key=order):
        if stop is not None and stop(req):
            break
        op, target = req["op"], req["ProductKey"]
        payload = tuple(req[c] for c in PRODUCT_FIELDS)
        if req["access"] != "ok":
            statuses[req["change_id"]] = (req["access"], None if op == "insert" else target)
        elif op in ("insert", "update") and not req["valid"]:
            statuses[req["change_id"]] = ("invalid", None if op == "insert" else target)
        elif op == "insert":
            if req["fits"]:
                live[key] = payload
                statuses[req["change_id"]] = ("inserted", key)
                key += 1
            else:
                statuses[req["change_id"]] = ("constraint_violation", None)
        elif target not in live:
            statuses[req["change_id"]] = ("not_found", target)
        elif op == "update":
            if req["fits"]:
                live[target] = payload
                statuses[req["change_id"]] = ("updated", target)
            else:
                statuses[req["change_id"]] = ("constraint_violation", target)
        else:
            del live[target]
            statuses[req["change_id"]] = ("deleted", target)
    return statuses, live, key


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_batch_equals_sequential_model(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    batch = ChangeBatch(t.products, t.changes, t.users)
    statuses, final, next_key = sequential_model(
        t.products.collect(), batch.reviewed.collect()
    )
    got = {r["change_id"]: (r["status"], r["ProductKey"]) for r in batch.outcomes.collect()}
    assert got == statuses
    catalog = {r["ProductKey"]: tuple(r[c] for c in PRODUCT_FIELDS) for r in batch.catalog.collect()}
    assert catalog == final
    assert batch.next_free_key() == next_key


def test_every_change_gets_one_outcome(spark, sf001):
    t = Tables(spark, sf001)
    batch = ChangeBatch(t.products, t.changes, t.users)
    outcomes = batch.outcomes
    assert outcomes.count() == t.changes.count()
    assert outcomes.select("change_id").distinct().count() == t.changes.count()


def _catalog_rows(spark, rows):
    from ledgerline.schemas import PRODUCTS

    return spark.createDataFrame(rows, PRODUCTS)


def _change_rows(spark, rows):
    from ledgerline.schemas import PRODUCT_CHANGES

    return spark.createDataFrame(rows, PRODUCT_CHANGES)


# A made-up request body.
BODY = (
    '{"ProductSubcategoryKey": 14, "ProductSKU": "LK-0815", "ProductName": "Lark Saddle", '
    '"ModelName": "Lark", "ProductDescription": "Padded, for long tours", '
    '"ProductColor": "Olive", "ProductSize": "M", "ProductStyle": "U", '
    '"ProductCost": 31.20, "ProductPrice": 64.90}'
)


def test_delete_update_delete_on_one_key(spark):
    ts = dt.datetime(2026, 3, 1)
    products = _catalog_rows(
        spark, [(1, 3, "LK-1", "Wren Bell", "Wren", "Loud", "Brass", "S", "U", Decimal("2.5"), Decimal(8))]
    )
    users = spark.createDataFrame([("admin", "admin", None)], "username string, role string, disabled boolean")
    changes = _change_rows(
        spark,
        [
            (1, ts, "admin", "delete", 1, None),
            (2, ts, "admin", "update", 1, BODY),
            (3, ts, "admin", "delete", 1, None),
            (4, ts, "admin", "insert", None, BODY),
            (5, ts, "admin", "update", 2, BODY.replace("64.90", "7.5")),
        ],
    )
    batch = ChangeBatch(products, changes, users)
    got = sorted((r["change_id"], r["status"], r["ProductKey"]) for r in batch.outcomes.collect())
    assert got == [
        (1, "deleted", 1),
        (2, "not_found", 1),
        (3, "not_found", 1),
        (4, "inserted", 2),
        (5, "updated", 2),
    ]
    catalog = batch.catalog.collect()
    assert [r["ProductKey"] for r in catalog] == [2]
    assert catalog[0]["ProductPrice"] == Decimal("7.5")
    assert batch.next_free_key() == 3


def test_insert_into_empty_catalog_gets_key_one(spark):
    products = _catalog_rows(spark, [])
    users = spark.createDataFrame([("admin", "admin", False)], "username string, role string, disabled boolean")
    changes = _change_rows(spark, [(10, dt.datetime(2026, 3, 1), "admin", "insert", 99, BODY)])
    batch = ChangeBatch(products, changes, users)
    assert [(r["status"], r["ProductKey"]) for r in batch.outcomes.collect()] == [("inserted", 1)]


def test_single_purpose_operations_on_made_up_requests(spark):
    def product(key, name, price):
        return (key, 14, "LK-0815", name, "Lark", "Padded, for long tours", "Olive", "M", "U", Decimal("31.2"), price)

    products = _catalog_rows(spark, [product(i, f"old {i}", Decimal(i)) for i in (1, 2, 3, 7)])
    users = spark.createDataFrame([("ann", "admin", None), ("bob", "viewer", None)], "username string, role string, disabled boolean")
    ts = dt.datetime(2026, 3, 1)

    def body(name, style="U"):
        return BODY.replace("Lark Saddle", name).replace('"U"', f'"{style}"')

    requests = [
        (1, ts, "ann", "insert", 2, body("first")),
        (2, ts, "bob", "insert", None, body("refused")),
        (3, ts, "ann", "insert", None, body("too long a style", "XY")),
        (4, ts, "ann", "insert", None, body("second")),
        (5, ts, "ann", "update", 2, body("early")),
        (6, ts, "ann", "update", 2, body("late")),
        (7, ts, "bob", "update", 3, body("refused")),
        (8, ts, "ann", "update", 99, body("nowhere")),
        (9, ts, "ann", "update", 3, body("too long a style", "XY")),
        (10, ts, "ann", "delete", 7, None),
        (11, ts, "bob", "delete", 1, None),
        (12, ts, "ann", "delete", 50, None),
    ]
    changes = _change_rows(spark, requests)
    old = {i: product(i, f"old {i}", Decimal(i)) for i in (1, 2, 3, 7)}
    price = Decimal("64.9")

    def rows(df):
        return {r["ProductKey"]: tuple(r) for r in df.select(*PRODUCT_COLUMNS).collect()}

    assert rows(insert_products(products, changes, users)) == old | {
        8: product(8, "first", price), 9: product(9, "second", price),
    }
    assert rows(insert_products(products, changes, users, next_key=20)).keys() == {1, 2, 3, 7, 20, 21}
    assert rows(update_products(products, changes, users)) == old | {2: product(2, "late", price)}
    assert rows(delete_products(products, changes, users)) == {i: old[i] for i in (1, 2, 3)}


def test_an_update_parses_each_body_only_for_its_review(spark, sf0001):
    t = Tables(spark, sf0001)

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    reviewed = review_requests(t.changes.where("op = 'update'"), t.users)
    assert 0 < parses(update_products(t.products, t.changes, t.users)) <= parses(reviewed)


def test_audit_rows_tell_what_was_applied(spark, odd, reviewed_odd):
    t = Tables(spark, odd)
    products, reviewed = reviewed_odd
    statuses, _, _ = sequential_model(products, reviewed)
    levels = {"not_found": "WARNING", "constraint_violation": "ERROR", "inserted": "INFO", "updated": "INFO", "deleted": "INFO"}
    want = {}
    for r in reviewed:
        status, key = statuses[r["change_id"]]
        if status in levels:
            logged = {x: r[x] for x in PRODUCT_FIELDS} if status in ("inserted", "updated") else None
            want[r["change_id"]] = (r["ts"], levels[status], r["username"], r["op"], status, key, logged)
    got = {}
    for r in ChangeBatch(t.products, t.changes, t.users).audit.collect():
        logged = json.loads(r["payload"], parse_float=Decimal, parse_int=int) if r["payload"] else None
        got[r["change_id"]] = (*tuple(r)[1:-1], logged)
    assert got == want


def request_day(r):
    ts = r["ts"]
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def by_day(r):
    return (request_day(r), r["change_id"])


@pytest.fixture(scope="module")
def reviewed_odd(spark, odd):
    t = Tables(spark, odd)
    return t.products.collect(), ChangeBatch(t.products, t.changes, t.users).reviewed.collect()


def _fields(catalog):
    return {r["ProductKey"]: tuple(r[c] for c in PRODUCT_FIELDS) for r in catalog.collect()}


def test_quiet_days_share_a_pass_over_the_catalog(spark, workdir):
    fields = (14, "LK-0815", "old", "Lark", "Padded", "Olive", "M", "U", Decimal(1), Decimal(2))
    products = _catalog_rows(spark, [(i, *fields) for i in range(1, 5)])
    users = spark.createDataFrame([("ann", "admin", None)], "username string, role string, disabled boolean")
    days = [dt.datetime(2026, 3, i) for i in range(1, 9)]
    changes = _change_rows(spark, [(i, ts, "ann", "insert", None, BODY) for i, ts in enumerate(days)])
    versions = CatalogVersions(spark, workdir)
    apply_in_daily_batches(products, changes, users, versions, days_at_once=1)
    log = versions.log()
    assert [x["next_key"] for x in log] == list(range(6, 14))
    assert [versions.read(x["path"]).count() for x in log] == list(range(5, 13))
    # Eight requests and four products: two passes, each of which stores the catalog once.
    assert len({x["outcomes"] for x in log}) == 2


@pytest.mark.parametrize("days_at_once", [7, 1000])
def test_daily_batches_equal_a_replay_in_day_order(spark, odd, workdir, reviewed_odd, days_at_once):
    t = Tables(spark, odd)
    versions = CatalogVersions(spark, workdir)
    apply_in_daily_batches(t.products, t.changes, t.users, versions, days_at_once=days_at_once)
    products, reviewed = reviewed_odd
    statuses, final, key = sequential_model(products, reviewed, order=by_day)
    assert _fields(versions.read()) == final

    days = sorted({request_day(r) for r in reviewed})
    log = versions.log()
    assert [x["label"] for x in log] == [f"day={x}" for x in days]
    assert log[-1]["next_key"] == key
    middle = days[len(days) // 2]
    _, at_middle, middle_key = sequential_model(
        products, reviewed, order=by_day, stop=lambda r: request_day(r) > middle
    )
    stored = log[len(days) // 2]
    assert stored["next_key"] == middle_key
    assert _fields(versions.read(stored["path"])) == at_middle

    next_keys = {x["label"].removeprefix("day="): x["next_key"] for x in log}
    ops = {r["change_id"]: (request_day(r), r["op"]) for r in reviewed}
    got = {r["change_id"]: tuple(r)[1:] for r in versions.outcomes(BATCH_OUTCOMES).collect()}
    assert got == {
        i: (*ops[i], *answer, next_keys[str(ops[i][0])]) for i, answer in statuses.items()
    }


def version_model(products, reviewed):
    """Replay requests in change_id order, recording every version of every key."""
    history = {}
    live = {}
    for row in products:
        history[row["ProductKey"]] = [[None, None, row["ProductName"], row["ProductPrice"]]]
        live[row["ProductKey"]] = True
    key = max(live, default=0) + 1
    for req in sorted(reviewed, key=lambda r: r["change_id"]):
        if req["access"] != "ok" or (req["op"] in ("insert", "update") and not req["valid"]):
            continue
        cid, target = req["change_id"], req["ProductKey"]
        if req["op"] == "insert":
            if req["fits"]:
                history[key] = [[cid, None, req["ProductName"], req["ProductPrice"]]]
                live[key] = True
                key += 1
        elif live.get(target):
            if req["op"] == "update":
                if req["fits"]:
                    history[target][-1][1] = cid
                    history[target].append([cid, None, req["ProductName"], req["ProductPrice"]])
            else:
                history[target][-1][1] = cid
                live[target] = False
    return {
        (k, i + 1): tuple(v) for k, versions in history.items() for i, v in enumerate(versions)
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_versions_equal_replay(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    batch = ChangeBatch(t.products, t.changes, t.users)
    want = version_model(t.products.collect(), batch.reviewed.collect())
    got = {
        (r["ProductKey"], r["version"]): (
            r["from_change_id"], r["to_change_id"], r["ProductName"], r["ProductPrice"]
        )
        for r in batch.versions.collect()
    }
    assert got == want


def test_batch_without_broadcasts_equals_model(spark, odd, monkeypatch):
    import ledgerline.operators.joins as joins
    import ledgerline.plans.changes as change_plans

    # Treat every dimension as too large to broadcast, so hot keys are salted.
    monkeypatch.setattr(joins, "at_most", lambda df, max_rows: False)
    monkeypatch.setattr(change_plans, "at_most", lambda df, max_rows: False)
    t = Tables(spark, odd)
    batch = ChangeBatch(t.products, t.changes, t.users)
    statuses, final, _ = sequential_model(t.products.collect(), batch.reviewed.collect())
    got = {r["change_id"]: (r["status"], r["ProductKey"]) for r in batch.outcomes.collect()}
    assert got == statuses
    catalog = {r["ProductKey"]: tuple(r[c] for c in PRODUCT_FIELDS) for r in batch.catalog.collect()}
    assert catalog == final


def test_daily_batches_go_on_after_a_stop_and_answer_late_requests(spark, odd, workdir, reviewed_odd):
    t = Tables(spark, odd)
    products, reviewed = reviewed_odd
    days = sorted({request_day(r) for r in reviewed})
    stop = days[len(days) // 2]
    # An accepted insert of an early day that comes in after its day was closed.
    answers, _, _ = sequential_model(products, reviewed, order=by_day)
    early = (r for r in sorted(reviewed, key=by_day) if answers[r["change_id"]][0] == "inserted")
    late = next(early)["change_id"]
    in_time = t.changes.where(F.col("change_id") != late)

    versions = CatalogVersions(spark, workdir)
    closed = in_time.where(change_day(F.col("ts")) <= F.lit(stop))
    apply_in_daily_batches(t.products, closed, t.users, versions)
    before = {r["change_id"]: tuple(r) for r in versions.outcomes(BATCH_OUTCOMES).collect()}
    written = versions.log()

    # A late request alone waits for the next open day.
    known = closed.union(t.changes.where(F.col("change_id") == late))
    apply_in_daily_batches(t.products, known, t.users, versions)
    assert versions.log() == written

    apply_in_daily_batches(t.products, t.changes, t.users, versions)
    after = {r["change_id"]: tuple(r) for r in versions.outcomes(BATCH_OUTCOMES).collect()}
    assert versions.log()[: len(written)] == written
    assert {i: after[i] for i in before} == before
    assert len(after) == len(reviewed)
    next_day = days[days.index(stop) + 1]
    assert after[late][1] == next_day
    # The same as if the late request had been sent on the day after the stop.
    moved = lambda r: (next_day if r["change_id"] == late else request_day(r), r["change_id"])
    statuses, final, key = sequential_model(products, reviewed, order=moved)
    assert {i: (x[3], x[4]) for i, x in after.items()} == statuses
    assert _fields(versions.read()) == final and versions.latest()["next_key"] == key
    apply_in_daily_batches(t.products, t.changes, t.users, versions)
    assert len(versions.log()) == len(days)


def test_a_product_that_stays_the_same_is_stored_once_for_all_days(spark, workdir):
    products = _catalog_rows(spark, [(i, *[None] * 10) for i in range(1, 51)])
    users = spark.createDataFrame([("admin", "admin", None)], "username string, role string, disabled boolean")
    days = [dt.datetime(2026, 3, x) for x in range(1, 11)]
    changes = _change_rows(spark, [(i, x, "admin", "delete", i, None) for i, x in enumerate(days, 1)])
    versions = CatalogVersions(spark, workdir)
    apply_in_daily_batches(products, changes, users, versions)
    assert [versions.read(x["path"]).count() for x in versions.log()] == list(range(49, 39, -1))
    # One product is gone before the first day ends.
    assert spark.read.parquet(f"{workdir}/days-*").count() == 49


def test_a_day_may_leave_no_products(spark, workdir):
    products = _catalog_rows(spark, [(1, *[None] * 10)])
    users = spark.createDataFrame([("admin", "admin", None)], "username string, role string, disabled boolean")
    when = [dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)]
    changes = _change_rows(
        spark, [(1, when[0], "admin", "delete", 1, None), (2, when[1], "admin", "insert", None, BODY)]
    )
    versions = CatalogVersions(spark, workdir)
    apply_in_daily_batches(products, changes, users, versions)
    sizes = [versions.read(x["path"]).count() for x in versions.log()]
    assert sizes == [0, 1] and versions.latest()["next_key"] == 3


def test_stored_batch_holds_catalog_answers_and_next_key(spark, odd, workdir, reviewed_odd):
    statuses, final, key = sequential_model(*reviewed_odd)
    catalog, following = jobs.run_change_batch(spark, odd, catalog_root=workdir)
    versions = CatalogVersions(spark, workdir)
    stored = {r["change_id"]: (r["status"], r["ProductKey"]) for r in versions.outcomes(OUTCOMES).collect()}
    assert stored == statuses and _fields(catalog) == final
    assert following == key == versions.latest()["next_key"]


def replay_lost_updates(products, reviewed, statuses):
    """Follow every field of every product through the requests, one at a time."""
    values = {(r["ProductKey"], x): r[x] for r in products for x in PRODUCT_FIELDS}
    last, found = {}, set()
    for r in sorted(reviewed, key=lambda r: r["change_id"]):
        status, key = statuses[r["change_id"]]
        if status not in ("inserted", "updated"):
            continue
        for field in PRODUCT_FIELDS:
            old, new = values.get((key, field)), r[field]
            values[key, field] = new
            if status == "inserted" or old == new:
                continue
            undone = last.get((key, field))
            if undone and undone["username"] != r["username"] and undone["old"] == new:
                texts = [None if x is None else str(x) for x in (old, new)]
                found.add((r["change_id"], field, key, r["username"], undone["id"], undone["username"], *texts))
            last[key, field] = {"username": r["username"], "old": old, "id": r["change_id"]}
    return found


def test_lost_updates_equal_a_replay(spark, odd, reviewed_odd):
    t = Tables(spark, odd)
    statuses, _, _ = sequential_model(*reviewed_odd)
    want = replay_lost_updates(*reviewed_odd, statuses)
    got = lost_updates(ChangeBatch(t.products, t.changes, t.users)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_an_undone_price_is_found(spark):
    products = _catalog_rows(spark, [(1, *[None] * 10)])
    users = spark.createDataFrame([(x, "admin", None) for x in ("ann", "bob")], "username string, role string, disabled boolean")
    prices = [("ann", "5.0"), ("bob", "6.0"), ("ann", "5.0"), ("ann", "6.0"), ("bob", "6.0"), ("bob", "5.0")]
    changes = _change_rows(
        spark,
        [(i, dt.datetime(2026, 3, 1), user, "update", 1, BODY.replace("64.90", price)) for i, (user, price) in enumerate(prices)],
    )
    got = lost_updates(ChangeBatch(products, changes, users)).collect()
    assert sorted(map(tuple, got)) == [
        (2, "ProductPrice", 1, "ann", 1, "bob", "6.0000", "5.0000"),
        (5, "ProductPrice", 1, "bob", 3, "ann", "6.0000", "5.0000"),
    ]


def test_revoked_users_leave_no_trace_and_move_no_key(spark, odd, workdir, reviewed_odd):
    products, reviewed = reviewed_odd
    statuses, final, _ = sequential_model(products, reviewed)
    keys = {i: key for i, (status, key) in statuses.items() if status == "inserted"}
    busiest = Counter(r["username"] for r in reviewed if r["change_id"] in keys).most_common(1)[0][0]

    live = {r["ProductKey"]: tuple(r[c] for c in PRODUCT_FIELDS) for r in products}
    changed = set()
    for r in sorted(reviewed, key=lambda r: r["change_id"]):
        old, _ = statuses[r["change_id"]]
        if r["username"] == busiest or old in ("unknown_user", "inactive_user", "forbidden", "invalid"):
            continue
        key, payload = keys.get(r["change_id"], r["ProductKey"]), tuple(r[c] for c in PRODUCT_FIELDS)
        if r["op"] == "insert":
            new = old
        elif key not in live:
            new = "not_found"
        elif r["op"] == "delete":
            new = "deleted"
            del live[key]
        else:
            new = "updated" if r["fits"] else "constraint_violation"
        if new in ("inserted", "updated"):
            live[key] = payload
        if new != old:
            changed.add((r["change_id"], old, new))
    assert _fields(jobs.revoke_user_changes(spark, odd, (busiest,), workdir)) == live != final
    listed = spark.read.parquet(f"{workdir}/changed_outcomes")
    assert {(r["change_id"], r["old_status"], r["new_status"]) for r in listed.collect()} == changed
    assert changed
    assert _fields(jobs.revoke_user_changes(spark, odd, ("nobody",))) == final
