"""Session settings and the shared work folder.

Jobs that write (snapshots, exports, streams) put their output under the folder
the cluster names in ``spark.checkpoint.dir``: it is shared by every executor and
survives the loss of any one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; any of them can be overridden by the caller.
# Partition sizes aim at a few hundred MB per task on large clusters: set
# spark.sql.shuffle.partitions high (AQE coalesces small ones) and let skew-join
# handling split any partition several times larger than the median.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local folder is not safe on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"


@contextmanager
def _set(spark: SparkSession, key: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(key, default)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Folders of a partitioned table that a task writes side by side.
OPEN_FOLDERS = 8


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Write tables of few partitions, such as years, without sorting the rows first.

    Spark sorts each task's rows by partition, in memory or on disk, unless it may keep a
    file open for each. Beyond ``OPEN_FOLDERS`` partitions in a task it sorts the rest.
    """
    return _set(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS), "0")


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action inside as soon as it ends.

    For jobs of many steps that write each step's result: without this, the files stay
    on the executors' disks until Spark's driver happens to collect garbage.
    """
    return _set(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")


# Rows that a Python worker is sent at once.
SMALL_BATCH = 1000


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Send rows to Python in small batches, for actions inside that read whole texts.

    Spark and Python each hold a batch more than once. With long texts, Spark's usual
    10,000 rows take hundreds of MB in each executor.
    """
    return _set(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(SMALL_BATCH), "10000")
