"""Exact top-k search by inner product, with columnar branch and bound.

Vectors lie in a vertical layout, one row per dimension. Scores build up one
block of dimensions at a time. After each block, the product of the norms still
to come bounds what a candidate can gain; candidates that cannot reach the k-th
best score any more are dropped, and the rest are compacted. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vector_blocks import TILE_QUERIES, search_blocks, usable_vectors
from ledgerline.operators.ranking import top_k_per_group

# Each component becomes the integer floor(SCALE * x).
SCALE = 256
# Dimensions added between two rounds of pruning.
DIMENSION_BLOCK = 16


def top_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its k best candidates in the block."""
    queries = np.floor(SCALE * queries).astype(np.int64)
    columns = np.ascontiguousarray(np.floor(SCALE * vectors).astype(np.int64).T)
    starts = range(0, len(columns), DIMENSION_BLOCK)
    # Norms of what follows after each block of dimensions.
    rest = [np.linalg.norm(columns[i + DIMENSION_BLOCK :].astype("f8"), axis=0) for i in starts]
    query_rest = [
        np.linalg.norm(queries[:, i + DIMENSION_BLOCK :].astype("f8"), axis=1) for i in starts
    ]
    for first in range(0, len(queries), TILE_QUERIES):
        tile = slice(first, first + TILE_QUERIES)
        opening = queries[tile, :DIMENSION_BLOCK] @ columns[:DIMENSION_BLOCK]
        for at, scores in enumerate(opening, start=first):
            query = queries[at]
            alive = np.flatnonzero(ids != query_ids[at])
            scores = scores[alive]
            if len(alive) > k:
                # The k most promising candidates' full scores: the k-th best can't be lower.
                promising = alive[np.argpartition(-scores, k)[:k]]
                least = (query @ columns[:, promising]).min()
            else:
                least = np.iinfo(np.int64).min
            for block, start in enumerate(starts):
                if block:
                    dims = slice(start, start + DIMENSION_BLOCK)
                    scores = scores + query[dims] @ columns[dims, alive]
                reach = scores + query_rest[block][at] * rest[block][alive] * (1 + 1e-9) + 0.5
                keep = reach >= least
                alive, scores = alive[keep], scores[keep]
            best = np.lexsort((ids[alive], -scores))[:k]
            yield int(query_ids[at]), ids[alive][best], scores[best]


def search_top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The k highest-scoring other vectors of each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``; every usable row is a candidate but
    the query's own. Ties go to the smaller ``vec_id``. Null vectors and those with
    null or non-finite components take no part; an empty table gives no row.
    """
    usable = usable_vectors(vectors)

    def search(*block: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return top_products(*block, k=k)

    found = search_blocks(usable.where(is_query), usable, search, "long")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
