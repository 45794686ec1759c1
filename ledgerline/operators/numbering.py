"""Consecutive numbering without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. The two
functions here number rows in a distributed way instead:

* ``number_by_unique_key`` numbers rows by a unique integer column (such as
  ``change_id``), optionally within groups. The key range is cut into at most
  ``max_buckets`` buckets of equal width; since keys are unique, no bucket can
  hold more rows than its width however skewed the groups are, and the prefix
  sums over bucket sizes never see more than ``max_buckets`` rows per group,
  however sparse the keys. Each bucket is numbered locally and shifted by the
  sizes of the earlier buckets of its group.
* ``number_in_order`` numbers rows by any sort order. The data is range
  partitioned and sorted, each row takes its place inside its partition, the
  result is checkpointed to the shared folder so those places cannot change,
  and each partition is shifted by the sizes of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_BUCKETS = 1 << 14

_BUCKET = "_number_bucket"
_LOCAL = "_number_local"
_OFFSET = "_number_offset"
_PART = "_number_part"


def number_by_unique_key(
    df: DataFrame,
    key: str,
    name: str,
    start: Column | int = 0,
    group_cols: Sequence[str] = (),
    max_buckets: int = DEFAULT_MAX_BUCKETS,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending ``key`` order within each group.

    ``key`` must be a non-null integer column, unique within each group. The
    bucket width comes from the key range (one scalar aggregate).
    """
    groups = list(group_cols)
    # Range arithmetic in DECIMAL(20,0): the span of two BIGINTs can exceed BIGINT.
    wide = "decimal(20,0)"
    bounds = df.select(F.min(key).cast(wide).alias("lo"), F.max(key).cast(wide).alias("hi"))
    # One scalar subquery holding both values, evaluated once.
    span = bounds.select(
        F.struct(
            F.col("lo").alias("lo"),
            F.greatest(F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(max_buckets)), F.lit(1))
            .cast(wide)
            .alias("width"),
        )
    ).scalar()
    lo, width = span.getField("lo"), span.getField("width")
    bucketed = df.withColumn(
        _BUCKET, F.floor((F.col(key).cast(wide) - lo) / width).cast("long")
    )
    in_bucket = Window.partitionBy(*groups, _BUCKET).orderBy(key)
    local = bucketed.withColumn(_LOCAL, F.row_number().over(in_bucket) - 1)
    sizes = bucketed.groupBy(*groups, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (
        Window.partitionBy(*groups)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        *groups, _BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFFSET)
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(offsets, [*groups, _BUCKET])
        .withColumn(name, (start_col + F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
        .drop(_BUCKET, _LOCAL, _OFFSET)
    )


def number_in_order(
    df: DataFrame, order: Sequence[Column], name: str, start: int = 1
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be total)."""
    ranked = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    sizes = ranked.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFFSET))
    # One row per partition: a bounded broadcast.
    return (
        ranked.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.lit(start) + F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )
