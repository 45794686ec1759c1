"""Finds the documents that match a text best by its words (BM25 in whole numbers).

Documents are searched where they lie. Each task indexes its documents block by block and
keeps the best of them for every item; Spark then merges the tasks' lists.

In a block, an item's terms with short lists are worked off term by term. Their scores,
summed for each document, form one more list with a known highest score. That list and
the long ones are then followed document by document. Lists that together can't lift a
document among the best are only looked up for documents that another list names, and a
document is left as soon as the lists still open can't bring it there. No document that
belongs in the result is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ranking import top_k_per_group

# Items that are searched for at once, and characters of their texts.
ITEMS_AT_ONCE, CHARACTERS_AT_ONCE = 4096, 1 << 24
# A block holds so many documents, or fewer if they have more terms than this.
BLOCK_DOCUMENTS, BLOCK_TERMS = 4096, 1 << 22
# A list is short if it names less than one in so many documents of a block.
SHORT = 16

FOUND = "item int, doc_id long, score long"

# Letters, digits and all bytes beyond ASCII belong to terms; A to Z become small.
_TERM_BYTES = bytes(
    x if x > 127 or chr(x).isalnum() else ord(" ") for x in bytes(range(256)).lower()
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


class Items:
    """The items of one search: how often each uses which term, and what a term weighs."""

    def __init__(self, texts: list[str | None]) -> None:
        counts = [Counter(terms_of((x or "").encode())) for x in texts]
        self.places = {x: i for i, x in enumerate(sorted(set().union(*counts)))}
        self.terms = [
            (
                np.array([self.places[x] for x in found], np.int64),
                np.array(list(found.values()), np.int64),
            )
            for found in counts
        ]
        self.weights = np.zeros(len(self.places), np.int64)
        self.documents = self.length = 0

    def occurrences(self, text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of terms of a document; which of the items' terms it has, and how often."""
        terms = terms_of(text)
        found = np.fromiter(map(self.places.get, terms, repeat(-1)), np.int64, len(terms))
        return (len(terms), *np.unique(found[found >= 0], return_counts=True))

    def weigh(self, documents: int, length: int, holding: dict[int, int]) -> None:
        """Set the weights from the number of documents, of their terms, and of holders."""
        self.documents, self.length = documents, length
        for term in range(len(self.weights)):
            rarity = (2 * documents + 2) / (2 * holding.get(term, 0) + 1)
            self.weights[term] = floor(1000 * log(rarity))


class Block:
    """An index of some documents: for each term its documents and their shares of score."""

    def __init__(self, items: Items, ids: list[int], found: list[tuple]) -> None:
        self.ids = np.array(ids, np.int64)
        sizes = np.array([x[0] for x in found], np.int64)
        terms = np.concatenate([x[1] for x in found])
        times = np.concatenate([x[2] for x in found])
        document = np.repeat(np.arange(len(found)), [len(x[1]) for x in found])
        order = np.argsort(terms, kind="stable")
        terms, times, self.document = terms[order], times[order], document[order]
        length = 100 - 25 + 25 * sizes * items.documents // items.length
        share = 1_000_000_000 * times // (1000 * times + 12 * length[self.document])
        self.score = items.weights[terms] * share
        self.starts = np.searchsorted(terms, np.arange(len(items.weights) + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.highest = np.zeros(len(items.weights), np.int64)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.score, self.starts[held])

    def search(
        self, terms: np.ndarray, times: np.ndarray, k: int, least: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places in the block) and scores that may be among the k best.

        All documents whose score is among the k best and at least ``least`` are there.
        """
        sizes = self.starts[terms + 1] - self.starts[terms]
        used = (sizes > 0) & (self.highest[terms] > 0)
        short = used & (sizes * SHORT < len(self.ids))
        lists = []
        if short.any():
            parts = [slice(self.starts[x], self.starts[x + 1]) for x in terms[short]]
            scores = np.concatenate([self.score[x] * n for x, n in zip(parts, times[short], strict=True)])
            # The sums of the short lists: one more list, in order of documents.
            named, at = np.unique(
                np.concatenate([self.document[x] for x in parts]), return_inverse=True
            )
            sums = np.zeros(len(named), np.int64)
            np.add.at(sums, at, scores)
            lists.append((int(sums.max()), named, sums))
            if len(sums) >= k:  # other lists can only add to these
                least = max(least, int(np.partition(sums, -k)[-k]))
        for term, n in zip(terms[used & ~short], times[used & ~short], strict=True):
            part = slice(self.starts[term], self.starts[term + 1])
            lists.append((int(self.highest[term] * n), self.document[part], self.score[part] * n))
        lists.sort(key=lambda x: -x[0])
        # What the lists from each place on can add at most.
        open_ = np.append(np.cumsum([x[0] for x in lists][::-1], dtype=np.int64)[::-1], 0)
        leading = [x[1] for x, rest in zip(lists, open_, strict=False) if rest >= least]
        if not leading:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        documents = np.unique(np.concatenate(leading))
        total = np.zeros(len(documents), np.int64)
        for (_, named, scores), rest in zip(lists, open_[1:], strict=True):
            at = np.minimum(np.searchsorted(named, documents), len(named) - 1)
            total += np.where(named[at] == documents, scores[at], 0)
            likely = total + rest >= least
            documents, total = documents[likely], total[likely]
        return documents, total


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The k best documents of each item, which is named by its place in ``texts``."""
    items = Items(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(items.places) + 2, np.int64)  # the last two: documents, terms
        for batch in batches:
            for text in batch.column(1):
                length, terms, _ = items.occurrences(text.as_py())
                holding[terms] += 1
                holding[-2:] += (length > 0, length)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(holding[held])], names=["term", "number"]
        )

    # One row for each term of the items at most.
    counts = documents.mapInArrow(count, "term long, number long").groupBy("term").sum("number")
    holding = {term: number for term, number in counts.collect()}
    total, length = (holding.get(len(items.places) + i, 0) for i in (0, 1))
    items.weigh(total, length, holding)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        ids, found, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                seen = items.occurrences(text.as_py())
                if len(seen[1]):
                    ids.append(doc_id.as_py())
                    found.append(seen)
                    held += len(seen[1])
                if len(ids) >= BLOCK_DOCUMENTS or held >= BLOCK_TERMS:
                    yield Block(items, ids, found)
                    ids, found, held = [], [], 0
        if ids:
            yield Block(items, ids, found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items.terms)
        for block in blocks(batches):
            for item, (terms, times) in enumerate(items.terms):
                ids, scores = best[item]
                least = int(scores[-1]) if len(scores) == k else 1
                new, new_scores = block.search(terms, times, k, least)
                if len(new):
                    new = np.append(ids, block.ids[new])
                    best[item] = _best(new, np.append(scores, new_scores), k)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), [len(x[0]) for x in best]).astype(np.int32)),
                pa.array(np.concatenate([x[0] for x in best])),
                pa.array(np.concatenate([x[1] for x in best])),
            ],
            names=["item", "doc_id", "score"],
        )

    return top_k_per_group(
        documents.mapInArrow(search, FOUND), ["item"], [F.desc("score"), F.asc("doc_id")], k
    )


def _in_blocks(items: DataFrame) -> Iterator[list[Row]]:
    rows, held = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        rows.append(row)
        held += len(row["text"] or "")
        if len(rows) >= ITEMS_AT_ONCE or held >= CHARACTERS_AT_ONCE:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def search_documents(
    spark: SparkSession, documents: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """The k documents that score highest for each item: item_id, rank, doc_id, score.

    ``documents`` has doc_id and text, ``items`` has item_id and text; other columns are
    ignored. Only scores above 0 count, and equal ones go by doc_id. Items are taken a few
    thousand at a time, each time against all documents. Items that agree in id and text
    count once; those that only share their id are ranked apart. Texts that are null or
    hold no term neither find nor are found. Repeated documents are ranked each on their
    own; those without a doc_id take no part.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    schema = items.select("item_id").schema.add("item", "integer")
    found = spark.createDataFrame([], schema).selectExpr(
        "item_id", "item rank", "0L doc_id", "0L score"
    )
    for rows in _in_blocks(items):
        names = spark.createDataFrame([(x["item_id"], i) for i, x in enumerate(rows)], schema)
        best = _search(texts, [x["text"] for x in rows], k)
        # A few thousand names at most.
        best = best.join(F.broadcast(names), "item")
        found = found.union(best.select("item_id", "rank", "doc_id", "score"))
    return found
