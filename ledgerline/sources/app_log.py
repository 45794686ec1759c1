"""The application's text log as a table of catalog writes.

An entry reads ``2026-03-01 09:05:07,123 - INFO - message`` and may go on over more lines.
Writes are logged in these words, where a product is given with all its fields:

    Product added by user <user>: ProductSubcategoryKey=7 ProductSKU='AB-1' ...
    Product with id <key> updated by user <user>: ProductSubcategoryKey=7 ...
    Product with id <key> deleted by user <user>
    Product with id <key> not found for update|deletion by user <user>
    Failed to add product: <error> by user <user>
    Failed to update|delete product with id <key>: <error> by user <user>
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerline.schemas import PRODUCT_FIELDS, PRODUCT_PAYLOAD, PRODUCT_TEXT_FIELDS
from ledgerline.sources.records import text_lines, whole_records

CATALOG_WRITES = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("level", StringType()),
        StructField("username", StringType()),
        StructField("op", StringType()),
        StructField("status", StringType()),
        StructField("ProductKey", LongType()),
        *PRODUCT_PAYLOAD.fields,
    ]
)

_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"
_START = re.compile(rf"{_TIME} - [A-Z]+ - ")
_ENTRY = re.compile(rf"({_TIME}) - ([A-Z]+) - (.*)", re.DOTALL)
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_PRODUCT = " ".join(
    f"{x}=(?P<{x}>{_QUOTED if x in PRODUCT_TEXT_FIELDS else r'[-+.0-9e]+'})" for x in PRODUCT_FIELDS
)
_KEY, _USER = r"(?P<key>-?\d+)", r"(?P<user>.*)"
# Level, operation and outcome of each kind of message.
_MESSAGES = [
    ("INFO", "insert", "inserted", rf"Product added by user {_USER}: {_PRODUCT}"),
    ("INFO", "update", "updated", rf"Product with id {_KEY} updated by user {_USER}: {_PRODUCT}"),
    ("INFO", "delete", "deleted", rf"Product with id {_KEY} deleted by user {_USER}"),
    ("WARNING", "update", "not_found", rf"Product with id {_KEY} not found for update by user {_USER}"),
    ("WARNING", "delete", "not_found", rf"Product with id {_KEY} not found for deletion by user {_USER}"),
    ("ERROR", "insert", "constraint_violation", rf"Failed to add product: .* by user {_USER}"),
    ("ERROR", "update", "constraint_violation", rf"Failed to update product with id {_KEY}: .* by user {_USER}"),
    ("ERROR", "delete", "constraint_violation", rf"Failed to delete product with id {_KEY}: .* by user {_USER}"),
]
_MESSAGES = [(*kind, re.compile(pattern, re.DOTALL)) for *kind, pattern in _MESSAGES]


def read_entry(entry: str) -> tuple | None:
    """What a log entry says of a catalog write (time as text), or None for any other."""
    parts = _ENTRY.fullmatch(entry)
    if parts is None:
        return None
    time, level, message = parts.groups()
    for logged, op, status, pattern in _MESSAGES:
        found = pattern.fullmatch(message) if logged == level else None
        if found is not None:
            said = found.groupdict()
            product = [
                literal_eval(said[x]) if x in PRODUCT_TEXT_FIELDS and x in said else said.get(x)
                for x in PRODUCT_FIELDS
            ]
            return time.replace(",", "."), level, said["user"], op, status, said.get("key"), *product
    return None


def read_app_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Catalog writes in the log files under ``path``, and all other entries.

    Times are UTC, in milliseconds. The key of an added product isn't logged. Texts are
    kept exactly. Entries that are no catalog writes keep their text as ``entry``.
    """
    entries = whole_records(text_lines(spark, path), lambda file, block: _START.match)
    # Everything comes as text at first; Spark then gives it the declared types.
    columns = CATALOG_WRITES.names

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_entry(x) or (None,) * len(columns) for x in batch["record"]]
            read = pd.DataFrame(found, columns=columns, dtype=object)
            read["entry"] = batch["record"].where(read["ts"].isna(), None)
            yield read

    texts = ", ".join(f"{x} string" for x in [*columns, "entry"])
    parsed = entries.mapInPandas(read, texts)
    writes = parsed.where("entry is null").withColumn("ts", F.concat("ts", F.lit("Z")))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_WRITES.fields]
    return writes.select(*typed), parsed.where("entry is not null and entry != ''").select("entry")



def ingest_app_log(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Store the log's catalog writes, and its other entries with their text.

    They go to the new folders ``writes`` and ``others`` under ``target``. Returns the writes.
    """
    writes, others = read_app_log(spark, path)
    others.write.mode("errorifexists").parquet(f"{target}/others")
    writes.write.mode("errorifexists").parquet(f"{target}/writes")
    return spark.read.schema(CATALOG_WRITES).parquet(f"{target}/writes")
