"""Exactly-once output of micro-batches without overwriting anything.

Each attempt at writing micro-batch N goes to a new folder
``batch_id=N/attempt=<id>`` and, once that write has committed, a row
(batch_id, attempt) is appended to a commit log. A replayed batch (after a
failure or restart) writes a second attempt with the same content; readers take
exactly one committed attempt per batch, so every batch counts once and no
folder is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchFolders:
    """Write-once, per-micro-batch output folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/_commits"

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write and commit a micro-batch; returns the folder of this attempt."""
        # A letter first, so the attempt is always discovered as text.
        attempt = "a" + uuid.uuid4().hex
        folder = f"{self.root}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(folder)
        entry = self.spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
        entry.coalesce(1).write.mode("append").parquet(self.commits)
        return folder

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.commits)
            return True
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def read(self) -> DataFrame:
        """All committed batches, one attempt each, with a ``batch_id`` column."""
        chosen = (
            self.spark.read.parquet(self.commits)
            .groupBy("batch_id")
            .agg(F.min("attempt").alias("attempt"))
        )
        rows = self.spark.read.option("basePath", self.root).parquet(f"{self.root}/batch_id=*")
        rows = rows.withColumn("batch_id", F.col("batch_id").cast("long")).withColumn(
            "attempt", F.col("attempt").cast("string")
        )
        return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def newest(self, keys: list[str], before: int | None = None) -> DataFrame:
        """Of each group of rows with equal ``keys``, the one written last.

        With ``before``, only micro-batches of a smaller number count.
        """
        rows = self.read()
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        values = [c for c in rows.columns if c not in [*keys, "batch_id"]]
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
