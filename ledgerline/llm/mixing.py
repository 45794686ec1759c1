"""Mixes sources to target weights, by repeating or leaving out whole documents.

Every source gets a target number of words. A document's expected number of copies
is its source's target over the source's size. The whole part is certain. The rest
is a probability, which pivotal rounding settles: two documents of a source pass
words between them, in a random direction, until one probability is 0 or 1. The
expected number of copies of each document stays as it was, and so does the
source's total.

Rounding runs as a reduction tree. Leaves hold about ``LEAF`` documents, picked by a
hash. Each leaves at most one document open, and those meet in the next level. So a
source misses its target by less than one document, however it is spread.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.numbering import number_in_order

WORD = r"[^\x20\x09-\x0D]+"
# Documents in a leaf, and leaves or nodes that meet in the next level's node.
LEAF = 2048
FAN_IN = 1024


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources ``weights`` in turn, in order of code points with null last."""
    numbered = number_in_order(sources, [F.asc_nulls_last("source")], "place", start=0)
    pick = F.element_at(F.lit(list(weights)), (F.col("place") % len(weights) + 1).cast("int"))
    return numbered.withColumn("weight", pick.cast("double")).drop("place")


def word_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all words.

    Parts follow ``weight``. No source gets more than ``most`` times its
    ``source_size``; what it can't take is shared among the others by weight.
    """
    cap = most * F.col("source_size")
    level, last = 0.0, None
    while level != last:
        # A source is full where its cap lies below its part at this level.
        full = cap < level * F.col("weight")
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        last, level = level, max(level, (share * total - (taken or 0.0)) / open_weight)
    return sources.withColumn("target", F.least(cap, level * F.col("weight")))


def round_group(rows: pd.DataFrame, seed: str, settle: bool) -> pd.DataFrame:
    """Settle the chances of one group until at most one document is open.

    ``chance`` becomes 0 or 1, but for the open document. With ``settle`` that one
    is rounded to the nearer side.
    """
    rows = rows.sort_values(["size", "doc_id", "chance"], ascending=False, ignore_index=True)
    draw = random.Random(seed).random
    chances, sizes = rows["chance"].tolist(), rows["size"].tolist()
    held = None
    for i, size in enumerate(sizes):
        if not 0 < chances[i] < 1:
            continue
        if held is None:
            held = i
            continue
        other = sizes[held]
        # Words that can pass from i to the held document, and back.
        gain = min((1 - chances[held]) * other, chances[i] * size)
        loss = min(chances[held] * other, (1 - chances[i]) * size)
        words = gain if draw() * (gain + loss) < loss else -loss
        for j, moved in ((held, words / other), (i, -words / size)):
            chance = chances[j] + moved
            chances[j] = float(round(chance)) if abs(chance - round(chance)) < 1e-9 else chance
        open_ones = [j for j in (held, i) if 0 < chances[j] < 1]
        held = open_ones[0] if open_ones else None
    if settle and held is not None:
        chances[held] = float(chances[held] >= 0.5)
    return rows.assign(chance=chances)


def _node_rounding(
    seed: str, settle: bool
) -> Callable[[tuple[str | None, int], pd.DataFrame], pd.DataFrame]:
    def run(key: tuple[str | None, int], rows: pd.DataFrame) -> pd.DataFrame:
        source, node = key
        return round_group(rows, f"{seed} {source} {int(node)}", settle)

    return run


def pivotal_rounding(rows: DataFrame, seed: int) -> DataFrame:
    """Turn ``chance`` into 0 or 1 while each source keeps its expected words.

    ``rows`` has doc_id, source, size (above 0 where the chance is open), chance and
    source_rows. The outcome depends on these and ``seed`` only.
    """
    leaves = F.ceil(F.col("source_rows") / LEAF)
    level = rows.withColumn("node", F.pmod(F.xxhash64("doc_id", F.lit(seed)), leaves))
    widest = rows.agg(F.max(leaves)).first()[0] or 1
    done = None
    while True:
        final = widest == 1
        settle = _node_rounding(f"{seed} {widest}", final)
        level = level.groupBy("source", "node").applyInPandas(settle, level.schema).checkpoint()
        settled = level.where("chance in (0, 1)")
        done = settled if done is None else done.union(settled)
        if final:
            return done.drop("node")
        level = level.where("chance not in (0, 1)").withColumn(
            "node", F.floor(F.col("node") / FAN_IN)
        )
        widest = -(-widest // FAN_IN)


def mix(
    documents: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document, and how many words that gives.

    Returns doc_id, source, size (words), source_size, target, copies and taken. A
    null source is a source of its own. Null and empty texts have no words and are
    never taken; repeated rows count as documents of their own.
    """
    sized = documents.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("size")
    ).select("doc_id", "source", F.col("size").cast("long").alias("size"))
    sized = sized.checkpoint()
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources = word_targets(cyclic_weights(sources, weights).checkpoint(), share, most)

    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = bounded_broadcast(sources.drop("weight").withColumnRenamed("source", "of"))
    open_rows = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("sure", F.floor(expected))
        .withColumn("chance", expected - F.col("sure"))
    )
    copies: Column = (F.col("sure") + F.col("chance")).cast("long")
    return (
        pivotal_rounding(open_rows, seed)
        .withColumn("copies", copies)
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def take_mix(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the mix takes them, each repeated ``copies`` times.

    Rows that share a ``doc_id`` are taken equally often.
    """
    copies = mixed.groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("_copies"))
    return (
        documents.join(
            bounded_broadcast(copies.where("_copies > 0"), max_rows=2_000_000),
            F.col("doc_id").eqNullSafe(F.col("_taken")),
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*documents.columns)
    )
