"""Shards of nearly equal size, through a fixed set of virtual slots.

A hash of ``doc_id`` puts each document into one of ``SLOTS`` slots for good. A
small table says which shard holds each slot. It is stored under a version number
and edited when shards are added or sizes drift apart, so a rebalance moves a few
slots and leaves every other document where it is.

Only DataFrame functions run here. What is planned as a whole, in one array, is
the table of slots, whose size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
# Bytes that a record takes besides its text.
RECORD_BYTES = 16

_PLAN = (
    "struct<loads:array<struct<load:bigint,shard:int>>,placed:array<struct<slot:int,shard:int>>>"
)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of each row; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(measured: DataFrame) -> DataFrame:
    """virtual_slot, bytes and rows of all slots, empty ones included."""
    used = measured.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    slots = measured.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return slots.join(F.broadcast(used), "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def _place(plan: Column, slot: Column) -> Column:
    """Give a slot to the shard with the least load, which stands first."""
    least = plan["loads"][0]
    grown = F.struct((least["load"] + slot["bytes"]).alias("load"), least["shard"].alias("shard"))
    others = F.slice(plan["loads"], 2, F.size(plan["loads"]))
    placed = F.struct(slot["virtual_slot"].alias("slot"), least["shard"].alias("shard"))
    return F.struct(
        F.sort_array(F.concat(others, F.array(grown))).alias("loads"),
        F.concat(plan["placed"], F.array(placed)).alias("placed"),
    )


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A new slot map (virtual_slot, shard) with nearly equal bytes in each shard.

    ``current`` is the map in force. Each shard keeps slots up to the mean load, the
    largest first; only the others move, each to the shard with the least load.
    Slots of shards numbered ``shards`` or above move as well.
    """
    if current is None:
        slots = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        slots = sizes.join(F.broadcast(current), "virtual_slot", "left")
    slots = slots.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    filled = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    )
    mean = slots.select(F.sum("bytes") / shards).scalar()
    slots = slots.withColumn("stays", F.col("shard").isNotNull() & (filled <= mean))

    numbers = slots.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    kept = slots.where("stays").groupBy("shard").agg(F.sum("bytes").alias("load"))
    loads = numbers.join(F.broadcast(kept), "shard", "left").agg(
        F.sort_array(
            F.collect_list(F.struct(F.coalesce("load", F.lit(0)).alias("load"), "shard"))
        ).alias("loads")
    )
    moving = slots.where("not stays").agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("moving")
    )
    start = F.struct("loads", F.array().alias("placed")).cast(_PLAN)
    moved = (
        moving.select("moving", loads.scalar().alias("loads"))
        .select(F.inline(F.aggregate("moving", start, _place)["placed"]))
        .select(F.col("slot").alias("virtual_slot"), "shard")
    )
    return slots.where("stays").select("virtual_slot", "shard").union(moved)


def save_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a slot map as a new version; an existing version is never replaced."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """virtual_slot and shard as stored under ``version``."""
    return spark.read.parquet(f"{path}/version={version}")


def assign(measured: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add shard, and ``slot``: the row's place in its shard, from 0 without gaps.

    Rows are counted inside their virtual slot, after those of the shard's earlier
    slots, so no task sorts a whole shard. Repeated rows get places of their own.
    """
    earlier = (
        Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = slot_map.join(F.broadcast(sizes), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    # The map has SLOTS rows.
    return (
        measured.withColumn("place", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(placed), "virtual_slot")
        .withColumn("slot", F.col("before") + F.col("place"))
        .drop("before", "place")
    )


def shard_documents(documents: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Shard all documents by bytes and store the first version of their slot map.

    Returns doc_id, size, text_crc32, virtual_slot, shard (from 0) and slot. Null and
    empty texts are stored as records without text; an empty table gives no rows.
    """
    measured = measure(documents).checkpoint()
    sizes = slot_sizes(measured)
    save_map(rebalance(sizes, shards), map_path, version=1)
    return assign(measured, sizes, read_map(documents.sparkSession, map_path, version=1))
