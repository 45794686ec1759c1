"""Near-duplicate documents by SimHash, joined in a space of bit counts.

A document's 64-bit fingerprint holds, for each bit, the majority among the hashes
of its word shingles. Cut into 32 segments of two bits, it becomes a point: the
number of set bits in each segment. The Manhattan distance of two points is never
more than the number of bits in which the fingerprints differ.

So fingerprints within 3 bits have points within 3. Of the two halves of the
segments, one is then within 1: it lies in the same grid cell, or one step along one
axis away. Each fingerprint is joined with those two kinds of cells, and the bits
are compared exactly. Equal fingerprints are joined once for all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.operators.joins import bounded_broadcast

HASH_SEED = 42
# The join below finds all pairs up to this many differing bits.
MAX_BITS = 3
_SEGMENTS = 16  # in each half of a fingerprint
# Hashes whose bits are counted at once, which bounds memory for very long texts.
_COUNTED = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no words.

    A-Z count as lower case; words are parted by ASCII white space. A text of fewer
    than ``shingle_words`` words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COUNTED):
        octets = hashes[start : start + _COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or "", shingle_words) for x in batch.column(1)]
            bits = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits)], names=["doc_id", "fingerprint"]
            )

    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


def _cells(fingerprint: Column) -> Column:
    """Both halves of the bit counts: 16 counts of two bits each, as a long."""
    halves = (F.shiftrightunsigned(fingerprint, 32), fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)))
    every_other = F.lit(0x55555555)
    counts = [
        x.bitwiseAND(every_other) + F.shiftright(x, 1).bitwiseAND(every_other) for x in halves
    ]
    return F.array(
        *(F.struct(F.lit(i).alias("half"), x.alias("cell")) for i, x in enumerate(counts))
    )


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """All pairs a, b of different fingerprints that differ in up to ``MAX_BITS`` bits."""
    points = distinct.select("fingerprint", F.inline(_cells(F.col("fingerprint"))))

    def step(segment: Column) -> Column:
        """The next cell along one axis; null at the edge, where both bits are set."""
        count = F.call_function("shiftright", F.col("cell"), 2 * segment).bitwiseAND(F.lit(3))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), 2 * segment)
        return F.when(count < 2, F.col("cell") + one)

    steps = F.transform(F.sequence(F.lit(0), F.lit(_SEGMENTS - 1)), step)
    near = points.select(
        F.col("fingerprint").alias("a"),
        "half",
        F.explode(F.array_compact(F.concat(F.array("cell"), steps))).alias("cell"),
    )
    own = points.withColumnRenamed("fingerprint", "b")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same = (near["half"] == own["half"]) & (near["cell"] == own["cell"])
    return (
        near.join(own, same & (F.col("a") != F.col("b")) & (differing <= MAX_BITS))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents whose fingerprints differ in up to 3 bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay; an empty table gives no rows.
    """
    prints = fingerprints(documents, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_fingerprints(classes))
    linked = classes.join(roots, F.col("fingerprint") == F.col("node"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    named = linked.join(smallest, "root").select("fingerprint", "smallest")
    components = classes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id.

    Rows that share a doc_id count as one document. Rows without doc_id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return documents.join(bounded_broadcast(copies, max_rows=2_000_000), "doc_id", "left_anti")
