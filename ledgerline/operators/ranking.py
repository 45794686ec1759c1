"""Top-k and ranking.

``top_k`` plans as a single ``TakeOrderedAndProject``: every task keeps its own k
best rows and only those reach the final merge. ``top_k_per_group`` filters a
``row_number`` window, which Spark turns into a partial ``WindowGroupLimit``
before the shuffle, so a group holding most of the rows still sends only k rows
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order``; ``order`` must end with a unique tie-breaker."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def ranked_top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows with their 1-based rank (the window only sees k rows)."""
    best = top_k(df, order, k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Ranks 1..k within each group, in ``order`` (ties broken by the caller's keys)."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
