"""Block join of query vectors with a table of vectors.

Vectors are packed into blocks, one row each: ids and values as bytes. Every
block of queries then meets every block of candidates in one task, which numpy
searches as a whole. A task holds one block of each side whatever the table's
size, and passes on only the best few candidates of each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Queries that one block holds at most, about.
QUERY_BLOCK = 4096
# Queries compared at once, which bounds the size of a tile of products.
TILE_QUERIES = 64

_BLOCK = "width int, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score {score}"

# Takes query ids and vectors, then candidate ids and vectors (as float64
# matrices, a row each); yields (query id, candidate ids, scores).
Search = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    Iterator[tuple[int, np.ndarray, np.ndarray]],
]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        widths = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        row_of = np.repeat(widths, widths)
        rows = [
            (int(w), ids[widths == w].tobytes(), values[row_of == w].tobytes())
            for w in np.unique(widths)
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([x[0] for x in rows], pa.int32()),
                pa.array([x[1] for x in rows], pa.binary()),
                pa.array([x[2] for x in rows], pa.binary()),
            ],
            names=["width", "ids", "vectors"],
        )


def search_blocks(
    queries: DataFrame, candidates: DataFrame, search: Search, score_type: str
) -> DataFrame:
    """Run ``search`` on each pair of blocks: query_id, vec_id, score.

    Both inputs come from ``usable_vectors``. Vectors of different length are not
    compared. A query id that occurs more than once is asked once, with the
    smallest of its vectors.
    """
    asked = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = queries.count() // QUERY_BLOCK + 1
    query_blocks = (
        asked.coalesce(blocks)
        .mapInArrow(_pack, _BLOCK)
        .repartition(blocks)
        .select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    )
    arrow_score = {"long": pa.int64(), "double": pa.float64()}[score_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked_ids, ids = (np.frombuffer(row[x], "i8") for x in ("query_ids", "ids"))
                asked_rows, rows = (
                    np.frombuffer(row[x], "f8").reshape(-1, row["width"])
                    for x in ("query_vectors", "vectors")
                )
                found = list(search(asked_ids, asked_rows, ids, rows))
                if not found:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found])),
                        pa.array(np.concatenate([x[1] for x in found])),
                        pa.array(np.concatenate([x[2] for x in found]), arrow_score),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    # Written once, or every block of queries would read and pack the whole table again.
    packed = candidates.mapInArrow(_pack, _BLOCK).withColumnRenamed("width", "w").checkpoint()
    # Pairs of blocks, not of vectors: each row here holds thousands of vectors.
    pairs = (
        query_blocks.hint("shuffle_replicate_nl")
        .join(packed)
        .where("width = w")
        .select("width", "query_ids", "query_vectors", "ids", "vectors")
    )
    return pairs.mapInArrow(run, _FOUND.format(score=score_type))
