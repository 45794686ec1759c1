"""Apply a batch of catalog change requests as set operations, without a loop.

Requests apply in ``change_id`` order and each gets exactly one status, the
first that applies:

====================  =====================================================
unknown_user          sender not in the user table (exact match)
inactive_user         sender disabled
forbidden             sender's role is not exactly ``admin``
invalid               insert or update body fails validation
not_found             update or delete of a key that is not live then
constraint_violation  typed payload breaks a column length limit
inserted / updated / deleted
====================  =====================================================

The sequential model needs no sequential execution. Whether an insert is
accepted depends only on its own request, so accepted inserts are numbered in
``change_id`` order from ``next_key`` (a distributed numbering, see
``operators.numbering``). Every key then has a lifetime: it is born before the
batch (it is in the catalog) or at its insert, and it dies at the first
accepted delete after its birth. An update or delete finds its key exactly when
it falls inside that lifetime, and the last updated change of a key supplies
its final fields. Lifetimes come from one aggregation, statuses from one join
on the key (broadcast when provably small, salted for hot keys otherwise), and
the new catalog from joins on the key - every step is a distributed Spark
operator, and hot keys collapse in partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import BROADCAST_MAX_ROWS, at_most, attach
from ledgerline.operators.numbering import number_by_unique_key, number_in_order
from ledgerline.operators.partitioning import spread
from ledgerline.plans.validation import (
    ACCESS_OK,
    screen_changes,
    with_validation,
    within_length_limits,
)
from ledgerline.schemas import BATCH_OUTCOMES, PRODUCT_COLUMNS, PRODUCT_FIELDS
from ledgerline.sources.files import CatalogVersions, Version, day_path

ACCESS_REVOKED = "revoked"

LOGGED_LEVELS = {
    "not_found": "WARNING",
    "constraint_violation": "ERROR",
    "inserted": "INFO",
    "updated": "INFO",
    "deleted": "INFO",
}

_CHANGE_COLUMNS = ["change_id", "ts", "username", "op", "ProductKey", "body"]


def default_next_key(products: DataFrame) -> Column:
    """Largest catalog key + 1, or 1 for an empty catalog (a scalar subquery)."""
    return products.select(F.coalesce(F.max("ProductKey") + 1, F.lit(1)).cast("long")).scalar()


def _key_column(next_key: int | Column | None, products: DataFrame) -> Column:
    if next_key is None:
        return default_next_key(products)
    if isinstance(next_key, Column):
        return next_key
    return F.lit(int(next_key)).cast("long")


def review_requests(changes: DataFrame, users: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Each request with its access, validation and length checks.

    Adds ``access``, ``valid``, ``errors``, the 10 typed fields and
    ``fits`` (true when no typed text exceeds its column limit), and drops the
    raw ``body`` once typed. ``keep`` names extra request columns to carry along.
    """
    requests = spread(changes.select(*_CHANGE_COLUMNS, *keep), "change_id")
    screened = screen_changes(requests, users)
    typed = with_validation(screened)
    is_body_op = F.col("op").isin("insert", "update")
    return typed.select(
        *[c for c in _CHANGE_COLUMNS if c != "body"],
        *keep,
        "access",
        F.when(is_body_op, F.col("valid")).otherwise(F.lit(True)).alias("valid"),
        F.when(is_body_op, F.col("errors")).alias("errors"),
        *[F.when(is_body_op, F.col(n)).alias(n) for n in PRODUCT_FIELDS],
        F.when(is_body_op, within_length_limits()).otherwise(F.lit(True)).alias("fits"),
    )


def accepted_inserts(reviewed: DataFrame) -> DataFrame:
    """Inserts that will be applied: allowed sender, valid body, within limits."""
    return reviewed.where(
        (F.col("op") == "insert")
        & (F.col("access") == ACCESS_OK)
        & F.col("valid")
        & F.col("fits")
    )


@dataclass
class ChangeBatch:
    """The outcome of applying one ordered batch of requests to a catalog.

    Requests apply in ascending ``order_col``, a unique integer column of
    ``changes`` (``change_id`` unless another order is given, such as a sequence
    number over (day, change_id) for daily batches).

    Requests of ``revoked`` users count as refused. Other users' new products still get
    the keys that they have when nobody is revoked.
    """

    products: DataFrame
    changes: DataFrame
    users: DataFrame
    next_key: int | Column | None = None
    order_col: str = "change_id"
    revoked: tuple[str, ...] = ()

    @cached_property
    def start_key(self) -> Column:
        return _key_column(self.next_key, self.products)

    @cached_property
    def small_keys(self) -> bool:
        """Whether per-key tables (births, lifetimes) provably fit a broadcast.

        They hold at most one row per catalog row plus one per request, so both
        inputs are checked (row counts only) instead of the derived tables.
        """
        half = BROADCAST_MAX_ROWS // 2
        return at_most(self.products.select(), half) and at_most(self.changes.select(), half)

    @cached_property
    def received(self) -> DataFrame:
        """Per-request checks, kept once: they feed numbering, lifetimes and statuses."""
        keep = [] if self.order_col in _CHANGE_COLUMNS else [self.order_col]
        reviewed = review_requests(self.changes, self.users, keep=keep)
        return reviewed.withColumn("_seq", F.col(self.order_col).cast("long")).checkpoint()

    @property
    def _is_revoked(self) -> Column:
        return F.coalesce(F.col("username").isin(*self.revoked), F.lit(False))

    @cached_property
    def reviewed(self) -> DataFrame:
        """The checks, with the requests of revoked users refused."""
        if not self.revoked:
            return self.received
        access = F.when(self._is_revoked, ACCESS_REVOKED).otherwise(F.col("access"))
        return self.received.withColumn("access", access)

    @cached_property
    def numbered(self) -> DataFrame:
        """Accepted inserts with their assigned ``new_key``, revoked ones included."""
        return number_by_unique_key(
            accepted_inserts(self.received), "_seq", "new_key", start=self.start_key
        ).checkpoint()

    @cached_property
    def inserted(self) -> DataFrame:
        """The inserts that are applied."""
        return self.numbered.where(~self._is_revoked) if self.revoked else self.numbered

    @cached_property
    def births(self) -> DataFrame:
        """Every key that is live at some point, with the request that created it."""
        before = self.products.select("ProductKey", F.lit(None).cast("long").alias("born"))
        created = self.inserted.select(F.col("new_key").alias("ProductKey"), F.col("_seq").alias("born"))
        return before.unionByName(created)

    @cached_property
    def lifetimes(self) -> DataFrame:
        """Per key: ``born`` and ``died`` positions (NULL: before the batch / alive).

        ``died_change_id`` names the delete that ended the key.
        """
        deletes = self.reviewed.where(
            (F.col("op") == "delete")
            & (F.col("access") == ACCESS_OK)
            & F.col("ProductKey").isNotNull()
        ).select("ProductKey", "_seq", "change_id")
        # Deletes of one key can be a large share of all requests: the join
        # broadcasts the births when provably small and salts hot keys otherwise.
        deaths = (
            attach(deletes, self.births, "ProductKey", salt_cols=["change_id"], small=self.small_keys)
            .where(F.col("born").isNull() | (F.col("_seq") > F.col("born")))
            .groupBy("ProductKey")
            .agg(
                F.min("_seq").alias("died"),
                F.min_by("change_id", "_seq").alias("died_change_id"),
            )
        )
        return self.births.join(deaths, "ProductKey", "left").checkpoint()

    @cached_property
    def resolved(self) -> DataFrame:
        """Every request with its final ``status`` and affected ``ProductKey``.

        Requests fall into three disjoint parts, unioned without joining back:
        accepted inserts (numbered), allowed updates and deletes (one join with
        the key lifetimes), and the rest (status from their own checks).
        """
        reviewed = self.reviewed
        columns = [c for c in reviewed.columns if c != "ProductKey"]
        op = F.col("op")
        allowed = F.col("access") == ACCESS_OK
        targets = reviewed.where(op.isin("update", "delete") & allowed & F.col("valid"))
        accepted = (op == "insert") & allowed & F.col("valid") & F.col("fits")
        rest = reviewed.where(~(op.isin("update", "delete") & allowed & F.col("valid")) & ~accepted)

        inserted = self.inserted.select(
            *columns, F.col("new_key").alias("ProductKey"), F.lit("inserted").alias("status")
        )

        spans = self.lifetimes.select("ProductKey", "born", "died", F.lit(True).alias("_known"))
        found = attach(
            targets, spans, "ProductKey", "left", salt_cols=["change_id"], small=self.small_keys
        )
        live = (
            F.col("_known").isNotNull()
            & (F.col("born").isNull() | (F.col("born") < F.col("_seq")))
            & (F.col("died").isNull() | (F.col("_seq") <= F.col("died")))
        )
        target_status = (
            F.when(~live, "not_found")
            .when((op == "update") & ~F.col("fits"), "constraint_violation")
            .when(op == "update", "updated")
            .otherwise("deleted")
        )
        applied = found.select(*columns, "ProductKey", target_status.alias("status"))

        rest_status = (
            F.when(~allowed, F.col("access"))
            .when(op.isin("insert", "update") & ~F.col("valid"), "invalid")
            .when(op == "insert", "constraint_violation")
            .otherwise("invalid")
        )
        rest_key = F.when(op == "insert", F.lit(None).cast("long")).otherwise(F.col("ProductKey"))
        refused = rest.select(*columns, rest_key.alias("ProductKey"), rest_status.alias("status"))

        out = inserted.unionByName(applied).unionByName(refused)
        return out.checkpoint()

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per request: change_id, op, status and the key it affected."""
        return self.resolved.select("change_id", "op", "status", "ProductKey")

    @cached_property
    def last_updates(self) -> DataFrame:
        """Per key, the payload of its last updated change (partially aggregated)."""
        updates = self.resolved.where(F.col("status") == "updated")
        return updates.groupBy("ProductKey").agg(
            F.max_by(F.struct(*PRODUCT_FIELDS), F.col("_seq")).alias("_last")
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog after the batch: the 11 product columns."""
        created = self.inserted.select(F.col("new_key").alias("ProductKey"), *PRODUCT_FIELDS)
        born = self.products.select(*PRODUCT_COLUMNS).unionByName(created)
        dead = self.lifetimes.where(F.col("died").isNotNull()).select("ProductKey")
        alive = born.join(dead, "ProductKey", "left_anti")
        merged = alive.join(self.last_updates, "ProductKey", "left")
        has_update = F.col("_last").isNotNull()
        return merged.select(
            "ProductKey",
            *[
                F.when(has_update, F.col(f"_last.{n}")).otherwise(F.col(n)).alias(n)
                for n in PRODUCT_FIELDS
            ],
        )

    @cached_property
    def audit(self) -> DataFrame:
        """Audit rows for logged outcomes: WARNING, ERROR or INFO with the payload."""
        levels = F.create_map(*[F.lit(x) for kv in LOGGED_LEVELS.items() for x in kv])
        logged = self.resolved.where(F.col("status").isin(*LOGGED_LEVELS))
        payload = F.when(
            F.col("status").isin("inserted", "updated"), F.to_json(F.struct(*PRODUCT_FIELDS))
        )
        return logged.select(
            "change_id",
            "ts",
            levels[F.col("status")].alias("level"),
            "username",
            "op",
            "status",
            "ProductKey",
            payload.alias("payload"),
        )

    @cached_property
    def following_key(self) -> Column:
        """The next free key after this batch (a scalar subquery)."""
        count = self.numbered.select(F.count(F.lit(1))).scalar()
        return self.start_key + count

    def next_free_key(self) -> int:
        """Run the batch's key count and return the next free key."""
        spark = self.products.sparkSession
        return int(spark.range(1).select(self.following_key.alias("k")).first()["k"])

    @cached_property
    def version_rows(self) -> DataFrame:
        """Every version of every key live at some point, with all 10 fields.

        ``from_seq`` / ``to_seq`` are the positions (in request order) of the
        requests that created and ended the version (NULL: before the batch /
        still current); ``from_change_id`` / ``to_change_id`` name them.
        """
        first = self.products.select(
            "ProductKey",
            F.lit(None).cast("long").alias("from_seq"),
            F.lit(None).cast("long").alias("from_change_id"),
            *PRODUCT_FIELDS,
        ).unionByName(
            self.inserted.select(
                F.col("new_key").alias("ProductKey"),
                F.col("_seq").alias("from_seq"),
                F.col("change_id").alias("from_change_id"),
                *PRODUCT_FIELDS,
            )
        ).withColumn("version", F.lit(1).cast("long"))
        updates = self.resolved.where(F.col("status") == "updated").select(
            "ProductKey",
            F.col("_seq").alias("from_seq"),
            F.col("change_id").alias("from_change_id"),
            *PRODUCT_FIELDS,
        )
        later = number_by_unique_key(
            updates, "from_seq", "version", start=2, group_cols=["ProductKey"]
        )
        every = first.unionByName(later)
        successors = every.select(
            "ProductKey",
            (F.col("version") - 1).alias("version"),
            F.col("from_seq").alias("to_seq"),
            F.col("from_change_id").alias("to_change_id"),
        ).where("version > 0")
        # A delete ends a key's last version. Its number is found first, without the fields, so
        # that the versions themselves are shuffled once and a hot product stays spread.
        last = later.groupBy("ProductKey").agg(F.max("version").alias("version"))
        deleted = (
            self.lifetimes.where(F.col("died").isNotNull())
            .join(last, "ProductKey", "left")
            .select(
                "ProductKey",
                F.coalesce("version", F.lit(1)).cast("long").alias("version"),
                F.col("died").alias("to_seq"),
                F.col("died_change_id").alias("to_change_id"),
            )
        )
        chained = every.join(successors.union(deleted), ["ProductKey", "version"], "left")
        return chained.select(
            "ProductKey",
            F.col("version").cast("int").alias("version"),
            "from_seq",
            "to_seq",
            "from_change_id",
            "to_change_id",
            *PRODUCT_FIELDS,
        )

    @cached_property
    def versions(self) -> DataFrame:
        """Version history: key, version, creating and ending request, name and price."""
        return self.version_rows.select(
            "ProductKey", "version", "from_change_id", "to_change_id", "ProductName", "ProductPrice"
        )


# --- the single-purpose operations ------------------------------------------


def insert_products(
    products: DataFrame, changes: DataFrame, users: DataFrame, next_key: int | None = None
) -> DataFrame:
    """The catalog plus accepted inserts, keyed next_key, next_key + 1, ..."""
    inserts = changes.where(F.col("op") == "insert")
    batch = ChangeBatch(products, inserts, users, next_key)
    created = batch.inserted.select(F.col("new_key").alias("ProductKey"), *PRODUCT_FIELDS)
    return products.select(*PRODUCT_COLUMNS).unionByName(created)


def update_products(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Each product replaced by its last accepted update (absent keys insert nothing)."""
    reviewed = review_requests(changes.where(F.col("op") == "update"), users)
    # Spark moves a filter ahead of the columns that it reads and then computes them inside
    # it: each body would be parsed again for every check of every field. So refused bodies
    # are passed over in the aggregate, which ignores rows without a position.
    position = F.when(F.col("valid") & F.col("fits"), F.col("change_id"))
    last = reviewed.where(F.col("access") == ACCESS_OK).groupBy("ProductKey").agg(
        F.max_by(F.struct(*PRODUCT_FIELDS), position).alias("_last")
    )
    merged = products.select(*PRODUCT_COLUMNS).join(last, "ProductKey", "left")
    has_update = F.col("_last").isNotNull()
    return merged.select(
        "ProductKey",
        *[
            F.when(has_update, F.col(f"_last.{n}")).otherwise(F.col(n)).alias(n)
            for n in PRODUCT_FIELDS
        ],
    )


def delete_products(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """The catalog without the keys named by deletes from allowed senders."""
    deletes = screen_changes(changes.where(F.col("op") == "delete"), users)
    removed = deletes.where(
        (F.col("access") == ACCESS_OK) & F.col("ProductKey").isNotNull()
    ).select("ProductKey").distinct()  # a key deleted over and over is shuffled once per task
    return products.select(*PRODUCT_COLUMNS).join(removed, "ProductKey", "left_anti")


def audit_summary(batch: ChangeBatch) -> DataFrame:
    """Requests per username, op and status, with first and last request time."""
    return batch.resolved.groupBy("username", "op", "status").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def changed_outcomes(before: ChangeBatch, after: ChangeBatch) -> DataFrame:
    """Requests that another set of revoked users gives another status, with both.

    Requests of the revoked users themselves are left out.
    """
    new = after.resolved.where(F.col("status") != ACCESS_REVOKED).select(
        "change_id", "username", "op", "ProductKey", F.col("status").alias("new_status")
    )
    old = before.outcomes.select("change_id", F.col("status").alias("old_status"))
    return old.join(new, "change_id").where("old_status != new_status")


def _as_text(field: str) -> Column:
    return F.col(field).cast("string")


def lost_updates(batch: ChangeBatch) -> DataFrame:
    """Updates that put back a value which another user had just replaced.

    An update sets all fields of its product, so a user who saw an old version undoes
    what others changed since. One row per update and field: what the field held before
    (``lost_value``) and after, and which update of whom is undone.

    Versions of a product, and changes of a field, are numbered and joined to the one
    before. So a product that is updated all the time is spread over tasks.
    """
    versions = batch.version_rows.select("ProductKey", "version", "from_change_id", *PRODUCT_FIELDS)
    before = versions.select(
        "ProductKey", (F.col("version") + 1).alias("version"), F.struct(*PRODUCT_FIELDS).alias("old")
    )
    fields = [
        F.when(
            ~F.col(x).eqNullSafe(F.col(f"old.{x}")),
            F.struct(F.lit(x).alias("field"), _as_text(f"old.{x}").alias("lost_value"), _as_text(x).alias("restored_value")),
        )
        for x in PRODUCT_FIELDS
    ]
    senders = batch.resolved.where(F.col("status") == "updated").select("change_id", "username")
    altered = (
        versions.join(before, ["ProductKey", "version"])
        .select("ProductKey", F.col("from_change_id").alias("change_id"), F.explode(F.array_compact(F.array(*fields))).alias("one"))
        .select("ProductKey", "change_id", "one.*")
        .join(senders, "change_id")
        .checkpoint()
    )
    placed = number_by_unique_key(altered, "change_id", "_nth", group_cols=["ProductKey", "field"])
    undone = placed.select(
        "ProductKey",
        "field",
        (F.col("_nth") + 1).alias("_nth"),
        F.col("change_id").alias("undone_change_id"),
        F.col("username").alias("undone_username"),
        F.col("lost_value").alias("_replaced"),
    )
    return (
        placed.join(undone, ["ProductKey", "field", "_nth"])
        .where(F.col("username") != F.col("undone_username"))
        .where(F.col("restored_value").eqNullSafe(F.col("_replaced")))
        .select(
            *("change_id", "field", "ProductKey", "username", "undone_change_id", "undone_username"),
            *("lost_value", "restored_value"),
        )
    )


# --- daily batches ----------------------------------------------------------


def change_day(ts: Column) -> Column:
    """UTC calendar day of a request time."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def _day(label: str) -> dt.date:
    return dt.date.fromisoformat(label.removeprefix("day="))


def apply_in_daily_batches(
    products: DataFrame,
    changes: DataFrame,
    users: DataFrame,
    versions: CatalogVersions,
    next_key: int | None = None,
    days_at_once: int = 31,
) -> None:
    """Apply requests one UTC day at a time, and store what each day leaves.

    Days apply in order and requests within a day in ``change_id`` order. Each day starts
    from the catalog and next free key of the day before, and ``versions`` lists its own
    catalog, answers and next free key together. Days listed before are never opened
    again, so a rerun goes on with the first unlisted day, and no answer or published key
    ever changes. A request that comes in after its day was closed is applied with the
    first open day, or waits for one.

    A pass reads and stores the whole catalog, so it takes ``days_at_once`` days, and more
    until it has a request for each product. The work then grows with the catalog and the
    requests, however many days they span. Only one row for each day comes to the driver.
    """
    dated = changes.withColumn("batch_date", change_day(F.col("ts")))
    published = versions.log()
    if published:
        closed = F.lit(_day(published[-1]["label"]))
        answered = versions.outcomes(BATCH_OUTCOMES).select("change_id")
        waiting = dated.join(answered, "change_id", "left_anti")
        first_open = waiting.where(F.col("batch_date") > closed).agg(F.min("batch_date")).first()[0]
        if first_open is None:
            return
        dated = waiting.withColumn("batch_date", F.greatest("batch_date", F.lit(first_open)))
        products, next_key = versions.read(), published[-1]["next_key"]
    requests = sorted(dated.groupBy("batch_date").count().collect())
    for part in _passes(requests, days_at_once, products.count()):
        todo = dated.where(F.col("batch_date").between(part[0], part[-1]))
        next_key = _apply_days(products, todo, users, versions, next_key)
        products = versions.read()


def _passes(
    requests: list[tuple[dt.date, int]], least_days: int, least_requests: int
) -> list[list[dt.date]]:
    """Consecutive days in groups with at least so many days and requests, but for the last."""
    passes, held = [[]], 0
    for day, count in requests:
        if len(passes[-1]) >= least_days and held >= least_requests:
            passes.append([])
            held = 0
        passes[-1].append(day)
        held += count
    return [x for x in passes if x]


def _count_below(bounds: list[int], value: Column) -> Column:
    """How many of the ascending ``bounds`` are below ``value``, by binary search."""
    array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])

    def further(found: Column, step: Column) -> Column:
        below = (found + step <= len(bounds)) & (F.get(array, found + step - 1) < value)
        return F.when(below, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), further)


def _apply_days(
    products: DataFrame,
    changes: DataFrame,
    users: DataFrame,
    versions: CatalogVersions,
    next_key: int | None,
) -> int:
    """Apply some days in one pass over (day, change_id); return the next free key.

    A day's catalog holds the product versions that are live at its last request.
    """
    ordered = number_in_order(changes, [F.asc("batch_date"), F.asc("change_id")], "_day_seq")
    batch = ChangeBatch(products, ordered, users, next_key, order_col="_day_seq")
    last = ordered.groupBy("batch_date").agg(F.max("_day_seq").alias("last")).collect()
    days, day_ends = zip(*sorted(last), strict=True)
    dates = F.split(F.lit(",".join(map(str, days))), ",").cast("array<date>")

    def day_of(position: Column) -> Column:
        return _count_below(day_ends, position)

    created = dict(batch.inserted.groupBy(day_of(F.col("_seq"))).count().collect())
    if next_key is None:
        next_key = batch.next_free_key() - sum(created.values())
    next_keys = list(accumulate((created.get(i, 0) for i in range(len(days))), initial=next_key))[1:]

    # The days that a version lives through form one range. It is written once with that
    # range, so a day adds what it changed and not another copy of the catalog.
    first = F.when(F.col("from_seq").isNull(), 0).otherwise(day_of(F.col("from_seq")))
    final = F.when(F.col("to_seq").isNull(), len(days) - 1).otherwise(day_of(F.col("to_seq")) - 1)
    per_day = batch.version_rows.withColumn("_first", first).withColumn("_final", final)
    catalogs = versions.new_location("days")
    (
        per_day.where("_first <= _final")
        .select(
            *PRODUCT_COLUMNS,
            dates[F.col("_first")].alias("first_day"),
            dates[F.col("_final")].alias("last_day"),
        )
        .write.mode("errorifexists")
        .parquet(catalogs)
    )
    outcomes = versions.new_location("outcomes")
    day = day_of(F.col("_seq"))
    keys = F.split(F.lit(",".join(map(str, next_keys))), ",").cast("array<bigint>")
    (
        batch.resolved.withColumn("batch_date", dates[day])
        .withColumn("next_key", keys[day])
        .select(*BATCH_OUTCOMES.names)
        .write.mode("errorifexists")
        .parquet(outcomes)
    )
    versions.register(
        [
            Version(day_path(catalogs, x), f"day={x}", outcomes, key)
            for x, key in zip(days, next_keys, strict=True)
        ]
    )
    return next_keys[-1]
