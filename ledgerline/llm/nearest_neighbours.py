"""Nearest neighbours by Euclidean distance, through tiles of int8 products.

Each vector is rounded to int8 steps of its own scale, and its rounding error is
kept. A matrix product of the small integers gives all distances of a tile, each
within the two rounding errors of the true one. A candidate survives if its
lowest possible distance is within the k-th lowest upper bound. Only survivors
are computed in double precision, and heaps merge them across blocks. No true
neighbour is lost.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vector_blocks import TILE_QUERIES, search_blocks, usable_vectors


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, the scale of each row, and the length of its rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and distances of its k nearest vectors in the block."""
    asked, asked_scale, asked_error = quantise(queries)
    small, scale, error = quantise(vectors)
    # float32 holds sums of int8 products exactly up to 2**24, that is 1040 dimensions;
    # longer vectors take float64.
    kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
    turned = small.T.astype(kind)
    length = (small.astype("f8") ** 2).sum(axis=1) * scale**2
    asked_length = (asked.astype("f8") ** 2).sum(axis=1) * asked_scale**2
    for first in range(0, len(queries), TILE_QUERIES):
        tile = slice(first, first + TILE_QUERIES)
        product = (asked[tile].astype(kind) @ turned).astype("f8")
        product *= asked_scale[tile, None] * scale
        total = asked_length[tile, None] + length
        about = np.sqrt(np.maximum(total - 2 * product, 0))
        # Rounding in the lines above can move a distance by this much.
        slack = asked_error[tile, None] + error + 1e-7 * np.sqrt(total)
        highest = np.where(ids == query_ids[tile, None], np.inf, about + slack)
        if len(ids) > k:
            reach = np.partition(highest, k - 1, axis=1)[:, k - 1 : k]
        else:
            reach = np.full((len(highest), 1), np.inf)
        survives = (about - slack <= reach) & (ids != query_ids[tile, None])
        for at, row in enumerate(survives, start=first):
            alive = np.flatnonzero(row)
            distance = np.sqrt(((vectors[alive] - queries[at]) ** 2).sum(axis=1))
            best = np.lexsort((ids[alive], distance))[:k]
            yield int(query_ids[at]), ids[alive][best], distance[best]


def merge_nearest(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Keep each query's k nearest in a heap while its partial results stream by."""
    heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
    for frame in frames:
        columns = (frame[x].tolist() for x in ("query_id", "score", "vec_id"))
        for query, distance, vec_id in zip(*columns, strict=True):
            heap, item = heaps[query], (-distance, -vec_id)
            if len(heap) < k:
                heapq.heappush(heap, item)
            elif item > heap[0]:
                heapq.heapreplace(heap, item)
    rows = [
        (query, rank, -vec_id, -distance)
        for query, heap in heaps.items()
        for rank, (distance, vec_id) in enumerate(sorted(heap, reverse=True), start=1)
    ]
    yield pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])


def search_nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``; every usable row is a candidate but
    the query's own. ``score`` is the Euclidean distance of the original vectors;
    ties go to the smaller ``vec_id``. Vectors that are null, all zero, or hold null
    or non-finite components take no part; an empty table gives no row.
    """
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))

    def search(*block: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return nearest_in_block(*block, k=k)

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return merge_nearest(frames, k)

    found = search_blocks(usable.where(is_query), usable, search, "double")
    return found.repartition("query_id").mapInPandas(
        merge, "query_id long, rank int, vec_id long, score double"
    )
