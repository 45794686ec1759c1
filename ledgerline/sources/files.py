"""File sinks and JSON-lines sources.

* ``export_json`` writes one JSON object per row into a new folder, keeping NULL
  fields and refusing to write into an existing folder.
* ``CatalogVersions`` keeps every catalog version (daily ones share a folder, where
  what stays the same is stored once) and a small append-only log of published versions. A version is listed only after its
  write has committed, so readers see the old or the new version, never a mix,
  and a failed write leaves the previous version untouched.
* ``read_json_objects`` reads records from JSON-lines files with a declared
  schema and sets unreadable lines aside with their raw text.
* ``append_rows`` appends to a persistent table (the audit trail).
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerline import schemas
from ledgerline.functions.json import is_json_object, lone_json

# ISO-8601 with microseconds, so timestamps survive a JSON round trip exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_raw_line"


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON-lines files into the new folder ``path``."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-lines files with a declared schema (ISO timestamps, any fraction)."""
    return spark.read.schema(schema).json(path)


def read_json_objects(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Records from JSON-lines files: (readable rows, quarantined lines).

    A line is readable when it is one JSON object, and nothing else, whose fields have
    the declared types. Every other non-blank line goes to the quarantine with its raw
    text as ``raw_line``; nothing is dropped silently. Blank lines carry no record.
    """
    with_raw = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    parsed = lines.select(
        "value",
        is_json_object(lone_json(F.col("value"))).alias("alone"),
        F.from_json("value", with_raw, {"columnNameOfCorruptRecord": CORRUPT}).alias("r"),
    )
    bad = ~F.col("alone") | F.col(f"r.{CORRUPT}").isNotNull() | F.col("r").isNull()
    readable = parsed.where(~bad).select(*[F.col(f"r.{n}").alias(n) for n in schema.names])
    return readable, parsed.where(bad).select(F.col("value").alias("raw_line"))


def read_product_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Product records from JSON-lines files, and the lines that hold none."""
    return read_json_objects(spark, path, schemas.PRODUCTS)


def read_change_requests(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Change requests from JSON-lines files, and the lines that hold none."""
    return read_json_objects(spark, path, schemas.PRODUCT_CHANGES)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (created on first use)."""
    df.write.mode("append").parquet(path)


class Version(NamedTuple):
    """One catalog version, and what the batch of requests that led to it left behind.

    ``outcomes`` is the folder of its answers and ``next_key`` the next free product key.
    """

    path: str
    label: str = ""
    outcomes: str | None = None
    next_key: int | None = None


VERSION_LOG = (
    "version long, path string, label string, outcomes string, next_key long, published_at timestamp"
)


# Ends the path of one day's catalog in a folder that holds several days.
LIVE_ON = "/live_on="


def day_path(folder: str, day: dt.date) -> str:
    """Names the catalog of ``day`` in a folder of product versions.

    Each version is stored there once, with the ``first_day`` and ``last_day`` that it
    belongs to.
    """
    return f"{folder}{LIVE_ON}{day}"


class CatalogVersions:
    """Catalog versions under one root folder, published through a version log.

    A line of the log names a version's catalog, outcomes and next free key, so all three
    appear together, and only when they are complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def log(self) -> list[Row]:
        """All published versions, oldest first: one short row for each."""
        try:
            log = self.spark.read.schema(VERSION_LOG).parquet(self.log_path)
            return log.orderBy("version").collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def latest(self) -> dict | None:
        """The newest published version as a dict of the log's columns."""
        log = self.log()
        return log[-1].asDict() if log else None

    def register(self, entries: list[Version]) -> None:
        """List already written versions, in order, in one append."""
        if not entries:
            return
        current = self.latest()
        first = 1 if current is None else int(current["version"]) + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (first + i, x.path, x.label, x.outcomes, x.next_key, now) for i, x in enumerate(entries)
        ]
        append_rows(self.spark.createDataFrame(rows, VERSION_LOG).coalesce(1), self.log_path)

    def new_location(self, name: str = "v") -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex}"

    def publish(
        self,
        catalog: DataFrame,
        label: str = "",
        outcomes: DataFrame | None = None,
        next_key: int | None = None,
    ) -> str:
        """Write ``catalog`` as a new version and publish it once complete."""
        path = self.new_location()
        catalog.select(*schemas.PRODUCT_COLUMNS).write.mode("errorifexists").parquet(path)
        answers = None
        if outcomes is not None:
            answers = self.new_location("outcomes")
            outcomes.write.mode("errorifexists").parquet(answers)
        self.register([Version(path, label, answers, next_key)])
        return path

    def outcomes(self, schema: StructType) -> DataFrame:
        """The answers stored with all published versions."""
        folders = sorted({x["outcomes"] for x in self.log() if x["outcomes"]})
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, path: str | None = None) -> DataFrame:
        """A version by path, or the newest published one."""
        if path is None:
            current = self.latest()
            if current is None:
                raise FileNotFoundError(f"no published catalog version under {self.root}")
            path = current["path"]
        folder, _, day = path.partition(LIVE_ON)
        if day:
            span = [StructField(x, DateType()) for x in ("first_day", "last_day")]
            stored = self.spark.read.schema(StructType(schemas.PRODUCTS.fields + span)).parquet(folder)
            return stored.where(F.lit(day).cast("date").between(F.col("first_day"), F.col("last_day"))).drop(
                "first_day", "last_day"
            )
        # Older stores have a folder for each day, but none for a day without products.
        folder, _, day = path.partition("/batch_date=")
        if not day:
            return self.spark.read.schema(schemas.PRODUCTS).parquet(path)
        dated = schemas.PRODUCTS.fields + [StructField("batch_date", DateType())]
        catalogs = self.spark.read.schema(StructType(dated)).parquet(folder)
        return catalogs.where(F.col("batch_date") == F.lit(day).cast("date")).drop("batch_date")
