"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into the session's number of shuffle partitions.

    For CPU-heavy row work (parsing JSON bodies) on inputs stored in a few large
    files. The number is given, so that Spark doesn't merge small partitions again.
    Hash partitioning is deterministic, so a retried task sees the same rows.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key)
