"""Joins whose broadcast side has a proven size bound.

A side is broadcast only after ``at_most`` has counted no more than ``max_rows``
rows in it; otherwise it is left to Spark's shuffle join (with AQE's skew-join
splitting for hot keys). The bound changes the join's plan, never its rows. The
count is a plain aggregate: each task sends one number, and on a projection of a
Parquet table it reads row counts from the file footers and no data.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Fixed dimension tables (categories, territories, users) must stay below this.
DIMENSION_MAX_ROWS = 100_000
# A growing dimension (products, customers) is broadcast only below this size.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of text."""
    if not at_most(df, max_rows):
        return False
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType == StringType()]
    if not texts:
        return True
    size = df.agg(F.sum(reduce(add, texts).cast("long"))).first()[0]
    return (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it provably has at most ``max_rows`` rows."""
    return F.broadcast(df) if at_most(df, max_rows) else df


# A key is hot when it may hold this share of the fact's rows.
HOT_SHARE = 0.01
# Rows of one hot key are spread over this many join partitions.
SALT_BUCKETS = 1024

_SALT = "_join_salt"


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys that may hold at least ``share`` of the fact's rows.

    Spark's frequent-items summary keeps a bounded table per task, so this is
    one pass over the key column with no shuffle; the answer is a superset of
    the truly hot keys and has at most ``1 / share`` values.
    """
    row = (
        fact.where(F.col(key).isNotNull())
        .select(key)
        .stat.freqItems([key], support=share)
        .first()
    )
    return list(row[0]) if row is not None else []


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str,
    salt_cols: list[str],
    buckets: int = SALT_BUCKETS,
    share: float = HOT_SHARE,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that spreads each hot key's fact rows over ``buckets`` tasks.

    Fact rows of a hot key get a salt from a hash of ``salt_cols`` (the same row
    always gets the same salt, so retried tasks agree); the hot keys' dimension
    rows are copied once per salt value. Other keys keep salt 0. The copies are
    bounded by ``buckets / share`` rows.

    Hot keys are looked for in ``hot_in``, or else in ``fact``. Name the stored table
    that ``fact`` comes from if it takes joins or shuffles to compute.
    """
    hot = hot_keys(fact if hot_in is None else hot_in, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    salted_fact = fact.withColumn(
        _SALT, F.when(is_hot, F.pmod(F.xxhash64(*salt_cols), F.lit(buckets))).otherwise(F.lit(0))
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.select("*", F.explode(salts).alias(_SALT))
    return salted_fact.join(salted_dim, [key, _SALT], how).drop(_SALT)


def attach(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_cols: list[str] | None = None,
    small: bool | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join dimension columns onto fact rows, broadcasting the dimension if small.

    ``dim`` must be unique on ``key``; only its needed columns should be passed.
    ``small`` states a bound the caller has already proven (for a derived
    dimension whose inputs were checked); otherwise ``dim`` is checked here. A
    dimension too large to broadcast is shuffle-joined; with ``salt_cols`` the
    hot keys of the fact are salted (``salted_join``, also on ``hot_in``) so that no
    task receives a hot key's rows alone.
    """
    if small is None:
        small = fits(dim, max_rows)
    if small:
        return fact.join(F.broadcast(dim), key, how)
    if salt_cols:
        return salted_join(fact, dim, key, how, salt_cols, hot_in=hot_in)
    return fact.join(dim, key, how)
