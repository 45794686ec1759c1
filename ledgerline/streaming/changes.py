"""Keep the catalog current from a stream of change requests.

Each micro-batch (``foreachBatch``) first lands its requests in a log of write-once
batch folders. Then a new catalog version is published, together with the answers and
the next free key. It equals the result of applying all requests so far in ``change_id``
order, whatever order they came in:

* usually a batch is newer than all before it and is applied to the newest version;
* when requests come in late, the stream goes back to the newest version that they can't
  have changed, and applies the requests since then again.

The audit table only grows. When a late request changes what became of others, their
rows are appended again, as a newer revision. The checkpoint records which batches are
done; one that is repeated after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline import schemas
from ledgerline.plans.changes import ChangeBatch
from ledgerline.sources.files import CatalogVersions
from ledgerline.streaming.batches import BatchFolders


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRODUCT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# What a late request can change about others that are already in the audit table.
_REVISED = ("status", "ProductKey", "payload")


def _span(label: str) -> tuple[int, int]:
    """Smallest change_id of the batch behind a version, and largest of all until then."""
    first, upto = label.split("..")
    return int(first), int(upto)


class CatalogStream:
    """Folders of one change stream: log, catalog versions with answers, and audit rows."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, users: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.products = products
        self.users = users
        self.log = BatchFolders(spark, f"{self.root}/log")
        self.audit = BatchFolders(spark, f"{self.root}/audit")
        self.versions = CatalogVersions(spark, f"{self.root}/catalog")

    def _apply(self, arrived: DataFrame, batch_id: int) -> None:
        landed = self.log.write(arrived.select(*schemas.PRODUCT_CHANGES.names), batch_id)
        batch = self.spark.read.schema(schemas.PRODUCT_CHANGES).parquet(landed)
        first, last = batch.agg(F.min("change_id"), F.max("change_id")).first()
        if first is None:
            return
        published = self.versions.log()
        if published:
            last = max(last, _span(published[-1]["label"])[1])
        base, start, done = self.products, None, None
        touched = first
        for version in reversed(published):
            since, upto = _span(version["label"])
            if upto < touched:  # no request that came later belongs before its end
                base, start, done = self.versions.read(version["path"]), version["next_key"], upto
                break
            touched = min(touched, since)
        todo = self.log.read().select(*schemas.PRODUCT_CHANGES.names)
        if done is not None:
            todo = todo.where(F.col("change_id") > done)
        changes = ChangeBatch(base, todo, self.users, start)
        answers = changes.outcomes.withColumn("revision", F.lit(batch_id).cast("long"))
        self.versions.publish(changes.catalog, f"{first}..{last}", answers, changes.next_free_key())
        self.audit.write(self._revised(changes.audit, batch_id), batch_id)

    def _revised(self, audit: DataFrame, batch_id: int) -> DataFrame:
        """The rows that the audit table lacks, or holds with something else."""
        if not self.audit.exists():
            return audit
        logged = self.audit.newest(["change_id"], before=batch_id)
        old = logged.select(
            F.col("change_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in _REVISED]
        )
        same = F.col("change_id") == F.col("_id")
        for c in _REVISED:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        return audit.join(old, same, "left_anti")

    def start(self, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self._apply).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def catalog(self) -> DataFrame:
        return self.versions.read()

    def outcomes(self) -> DataFrame:
        """The answer to each request so far."""
        answers = StructType([*schemas.OUTCOMES.fields, StructField("revision", LongType())])
        values = F.struct(*schemas.OUTCOMES.names)
        newest = self.versions.outcomes(answers).groupBy("change_id").agg(
            F.max_by(values, "revision").alias("answer")
        )
        return newest.select("answer.*")

    def audit_rows(self) -> DataFrame:
        """The newest revision of each audit row."""
        return self.audit.newest(["change_id"]).select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.AUDIT.fields]
        )
