"""Read the catalog from a relational database in parallel key ranges.

Spark splits ``[lower, upper)`` into ``num_partitions`` strides on ``ProductKey``.
The first range is open below (and takes NULL keys) and the last is open above,
so every row is read exactly once whatever the bounds: the bounds only divide
the work. Each executor opens its own connection, so the database must be
reachable from all of them. Decimals are read as DECIMAL(15,4) through the
declared column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas

_CUSTOM_TYPES = ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()}" for f in schemas.PRODUCTS.fields
)


def read_products_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Every row of the database table ``table``, read in ``num_partitions`` key ranges."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper <= lower:
        upper = lower + 1
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "ProductKey")
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
        .option("customSchema", _CUSTOM_TYPES)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PRODUCTS.fields]
    )
