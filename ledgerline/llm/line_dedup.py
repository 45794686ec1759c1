"""Removes lines that repeat an earlier line, exactly or but for one word in five.

Lines are compared by their words. Nearly equal means that the shorter line has at
least five times as many words as must be replaced, added or removed.

Two joins find such lines, and every match is verified on the whole lines:

- Deletion neighbourhoods. Each line emits its first and its last words with every
  single word left out. Lines that differ in one word there share a variant, and most
  near copies are found this way, as copies of the earliest line with that variant.
- Runs, among the few lines that are left. A line is seen as its runs of three words,
  with blanks beyond both ends. An edit changes at most three runs, so of two lines with
  k edits between them, each has at most 3k runs that the other lacks. If the runs of
  both are put in the same order, their first 3k + 1 therefore have one in common. The
  rarest come first, so that common phrases bring few lines together. This loses nothing.

Before either, a line with more than 3k runs that stand in no other line is set aside,
since it has no near copy. A bitmap of the runs that stand in several lines tells.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.rolling_hash import INVERSE, powers, running_hashes
from ledgerline.operators.joins import BROADCAST_MAX_ROWS, attach, bounded_broadcast, salted_join
from ledgerline.session import shuffles_freed, small_batches

# Lines match with one edit for each so many words; shorter ones must be equal.
MIN_WORDS_EDITED = 5
# Runs that one edit can change: as many as a run has words.
RUN = 3
# Words at each end of a line of which variants are made.
END = 8

_FACTORS = [np.uint64(xxh3_64_intdigest(x) | 1) for x in ("first", "second", "third")]
# The bitmap of runs comes in chunks of 2**CHUNK bits, and in 2**MOST bits at most.
CHUNK, MOST = 24, 34
# Documents whose words are held in memory at once.
_PART = 256
# Documents whose runs are placed or looked up in the bitmap at once.
_LOOKUP = 16 * _PART
# Bytes of text that are gathered for that at most.
_LOOKUP_BYTES = 1 << 25

_LINES = "doc_id long, row long, line int, hash long, size int"


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line numbers, hashes and numbers of words of a text's lines.

    Lines without a word are left out.
    """
    lines = [x.split() for x in text.split("\n")]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    stops = np.cumsum(sizes)
    sums = running_hashes(_word_hashes(list(chain.from_iterable(lines))))
    at = np.flatnonzero(sizes)
    sizes, stops = sizes[at], stops[at]
    starts = stops - sizes
    return at, (sums[stops] - sums[starts]) * powers(INVERSE, len(sums))[starts], sizes


def word_runs(lines: list[list[str]]) -> np.ndarray:
    """Hashes of the runs of each line in turn: two more than it has words."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    stops = np.cumsum(sizes + 4)
    codes = np.zeros(sizes.sum() + 4 * len(lines), np.uint64)
    places = np.repeat(4 * np.arange(len(lines)) + 2, sizes) + np.arange(sizes.sum())
    codes[places] = _word_hashes(list(chain.from_iterable(lines)))
    runs = sum(codes[i : len(codes) - 2 + i] * x for i, x in enumerate(_FACTORS))
    within = np.ones(len(codes), bool)
    within[stops - 2] = within[stops - 1] = False
    return runs[within[:-2]]


def numbered_runs(words: list[str]) -> np.ndarray:
    """The runs of one line, where a run that comes again counts as another one."""
    runs = np.sort(word_runs([words]))
    new = np.append(True, runs[1:] != runs[:-1])
    again = np.arange(len(runs)) - np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    return runs + again.astype(np.uint64) * _FACTORS[0]


def gap_variants(lines: list[list[str]]) -> np.ndarray:
    """Hashes of each line's first and last words with one left out, a row per line.

    Short lines are filled up with blanks, so that one word more or less is a gap too.
    """
    blank = [""] * END
    ends = chain.from_iterable(((x + blank)[:END], (blank + x)[-END:]) for x in lines)
    codes = _word_hashes(list(chain.from_iterable(ends))).reshape(-1, END)
    gaps = [running_hashes(np.delete(codes, i, axis=1))[:, -1] for i in range(END)]
    return np.stack(gaps, axis=1).reshape(len(lines), 2 * END)


def word_edits(a: list[str], b: list[str]) -> int:
    """How many words must be replaced, added or removed to turn a into b.

    The bits of a number stand for a column of the table of distances (Myers, 1999).
    """
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last, edits = (1 << len(a)) - 1, len(a) - 1, len(a)
    more, less = every, 0
    for word in b:
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = (less | ~(across | more)) & every, more & across
        edits += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 | 1, down << 1
        same |= less
        more, less = (down | ~(same | up)) & every, up & same
    return edits


def nearly_equal(a: str, b: str) -> bool:
    """True if at most one word in five of the shorter line differs."""
    short, long = sorted((a.split(), b.split()), key=len)
    most = len(short) // MIN_WORDS_EDITED
    return len(long) - len(short) <= most and (short == long or word_edits(short, long) <= most)


def pack_places(places: np.ndarray) -> bytes:
    """Sorted places in a chunk as two bytes each, after how many share their upper byte."""
    upper = np.bincount((places >> np.uint64(16)).astype(np.int64), minlength=1 << (CHUNK - 16))
    return upper.astype(np.uint32).tobytes() + places.astype(np.uint16).tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    """What ``pack_places`` was given."""
    uppers = 1 << (CHUNK - 16)
    upper = np.repeat(np.arange(uppers) << 16, np.frombuffer(packed, np.uint32, uppers))
    return upper | np.frombuffer(packed, np.uint16, offset=4 * uppers)


def _row(documents: DataFrame) -> Column:
    """A key of the row's content, so that ids that are null or repeated do no harm."""
    return F.xxhash64("doc_id", "text")


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), _row(documents).alias("row"), "text"
    )


def _hashed_lines(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(x.as_py() or "") for x in batch.column(2)]
            if not found:
                continue
            doc = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            at, hashes, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(doc),
                    batch.column(1).take(doc),
                    pa.array(at.astype(np.int32)),
                    pa.array(hashes.view(np.int64)),
                    pa.array(sizes.astype(np.int32)),
                ],
                names=["doc_id", "row", "line", "hash", "size"],
            )

    return _rows(documents).mapInArrow(run, _LINES)


def _long_lines(texts: list[str | None]) -> list[tuple[int, int, list[str]]]:
    """Text, line number and words of each line that an edit can leave near another."""
    return [
        (doc, i, words)
        for doc, text in enumerate(texts)
        for i, line in enumerate((text or "").split("\n"))
        if len(words := line.split()) >= MIN_WORDS_EDITED
    ]


def _run_places(lines: list[list[str]], bits: int, turn: int) -> np.ndarray:
    """Places of the lines' runs in a bitmap; runs that clash in one turn don't in another."""
    return word_runs(lines) * _FACTORS[turn] >> np.uint64(64 - bits)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, or fewer if their texts are long."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if sum(map(len, held)) >= rows or size >= _LOOKUP_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _shared_runs(documents: DataFrame, bits: int, turn: int) -> Broadcast[dict[int, bytes]]:
    """A bitmap of 2**bits places, set where the runs of two or more lines fall.

    It consists of compressed chunks, and is never unpacked as a whole.
    """

    def places_of(texts: list[str | None]) -> np.ndarray:
        lines = [x.split() for x in {x for text in texts for x in (text or "").split("\n")}]
        lines = [x for x in lines if len(x) >= MIN_WORDS_EDITED]
        return _run_places(lines, bits, turn) if lines else np.zeros(0, np.uint64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, _LOOKUP):
            for start in range(0, len(batch), _LOOKUP):
                texts = batch.column(0).slice(start, _LOOKUP)
                parts = range(0, len(texts), _PART)
                places = np.concatenate([places_of(texts.slice(i, _PART).to_pylist()) for i in parts])
                places.sort()
                if not len(places):
                    continue
                # Two of a kind say as much as many.
                places = places[np.append([True, True], places[2:] != places[:-2])[: len(places)]]
                chunks, starts = np.unique(places >> np.uint64(CHUNK), return_index=True)
                parts = np.split(places & np.uint64((1 << CHUNK) - 1), starts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks.astype(np.int32)), pa.array(map(pack_places, parts), pa.binary())],
                    names=["chunk", "places"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            # Few places are set, so that little is left to send and to hold.
            bitmap = zlib.compress(np.packbits(several).tobytes(), 1)
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()), pa.array([bitmap], pa.binary())],
                names=["chunk", "places"],
            )

        current = None
        for batch in batches:
            for chunk, places in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if chunk != current:
                    if current is not None:
                        yield packed()
                    current = chunk
                    once, several = np.zeros(1 << CHUNK, bool), np.zeros(1 << CHUNK, bool)
                at = unpack_places(places)
                several[at[once[at]]] = True
                several[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        if current is not None:
            yield packed()

    chunks = (
        documents.select("text")
        .mapInArrow(place, "chunk int, places binary")
        .repartition("chunk")
        .sortWithinPartitions("chunk")
        .mapInArrow(count, "chunk int, places binary")
        # The iterator below outlives its query, whose shuffle files may be gone by then.
        .checkpoint()
    )
    bitmap = {chunk: bytes(places) for chunk, places in chunks.toLocalIterator()}
    return documents.sparkSession.sparkContext.broadcast(bitmap)


def _are_set(places: np.ndarray, bitmap: dict[int, bytes]) -> np.ndarray:
    """Which of the places are set in the bitmap. One chunk at a time is unpacked."""
    chunks = (places >> np.uint64(CHUNK)).astype(np.uint16)
    order = np.argsort(chunks, kind="stable")
    found = np.zeros(len(places), bool)
    for at in np.split(order, np.flatnonzero(np.diff(chunks[order])) + 1):
        part = np.frombuffer(zlib.decompress(bitmap[int(chunks[at[0]])]), np.uint8)
        place = (places[at] & np.uint64((1 << CHUNK) - 1)).astype(np.int64)
        found[at] = part[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1
    return found


def _may_have_copy(places: np.ndarray, sizes: np.ndarray, bitmap: dict[int, bytes]) -> np.ndarray:
    """For each line, whether few enough of its runs stand in no other line.

    ``places`` are those of the runs of all lines in turn, and ``sizes`` their words.
    """
    alone = 1 - _are_set(places, bitmap).astype(np.int64)
    own = np.add.reduceat(alone, np.cumsum(sizes + 2) - sizes - 2)
    return own <= RUN * (sizes // MIN_WORDS_EDITED)


def _bits(words: int) -> int:
    """Size of the bitmap for so many words: 4 to 8 places for each."""
    return min(max((4 * words).bit_length(), CHUNK), MOST)


def _suspects(documents: DataFrame, words: int) -> DataFrame:
    """``hash``, ``first`` place and ``words`` of all lines that may have a near copy."""
    bits = _bits(words)
    shared = _shared_runs(documents, bits, turn=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, _LOOKUP):
            for start in range(0, len(batch), _LOOKUP):
                yield from likely(batch.slice(start, _LOOKUP))

    def likely(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = [batch.slice(i, _PART) for i in range(0, len(batch), _PART)]
        # Places take little memory. Words are split again for the lines that stay.
        places, sizes = [], []
        for part in parts:
            lines = [x for _, _, x in _long_lines(part.column(2).to_pylist())]
            sizes.append(np.array([len(x) for x in lines], np.int64))
            places.append(_run_places(lines, bits, turn=0) if lines else np.zeros(0, np.uint64))
        stops = np.cumsum([len(x) for x in sizes])
        if not stops[-1]:
            return
        stay = _may_have_copy(np.concatenate(places), np.concatenate(sizes), shared.value)
        for part, chosen in zip(parts, np.split(stay, stops[:-1]), strict=True):
            if not chosen.any():
                continue
            found = _long_lines(part.column(2).to_pylist())
            kept = [found[i] for i in np.flatnonzero(chosen)]
            hashes = [running_hashes(_word_hashes(x))[-1] for _, _, x in kept]
            doc = pa.array([x[0] for x in kept], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(doc),
                    part.column(1).take(doc),
                    pa.array([x[1] for x in kept], pa.int32()),
                    pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    pa.array([" ".join(x[2]) for x in kept], pa.string()),
                ],
                names=["doc_id", "row", "line", "hash", "words"],
            )

    lines = _rows(documents).mapInArrow(
        run, "doc_id long, row long, line int, hash long, words string"
    )
    distinct = (
        lines.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "row", "line")).alias("first"), F.first("words").alias("words"))
        .checkpoint()
    )
    shared.destroy()
    return distinct


def _still_suspect(texts: DataFrame) -> DataFrame:
    """Those of the lines that may have a near copy among them."""
    words = texts.agg(F.sum(F.size(F.split("words", " ")))).first()[0] or 0
    bits = _bits(words)
    shared = _shared_runs(texts.select(F.col("words").alias("text")), bits, turn=1)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lines are shorter than texts.
        for batch in _gathered(batches, 2 * _LOOKUP):
            if len(batch):
                lines = [x.split() for x in batch.column(2).to_pylist()]
                places = _run_places(lines, bits, turn=1)
                sizes = np.array([len(x) for x in lines])
                yield batch.filter(pa.array(_may_have_copy(places, sizes, shared.value)))

    kept = texts.mapInArrow(keep, texts.schema).checkpoint()
    shared.destroy()
    return kept


def _marked(texts: DataFrame) -> DataFrame:
    """Each line with those of its runs that any near copy must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PART):
                part = batch.slice(start, _PART)
                found = [numbered_runs(x.split()) for x in part.column(1).to_pylist()]
                sizes = np.array([len(x) for x in found])
                line = np.repeat(np.arange(len(found)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(line)),
                        pa.array((sizes[line] - 2).astype(np.int32)),
                        pa.array(np.concatenate(found).view(np.int64)),
                    ],
                    names=["hash", "size", "run"],
                )

    runs = texts.select("hash", "words").mapInArrow(run, "hash long, size int, run long")
    shared = runs.groupBy("run").count().where("count > 1")
    # Runs of this line alone are the rarest of all, and take up places without a match.
    places = F.expr(f"{RUN} * (size div {MIN_WORDS_EDITED}) + 1 - (size + 2 - size(runs))")
    return (
        runs.join(shared, "run")
        .groupBy("hash", "size")
        .agg(F.array_sort(F.collect_list(F.struct("count", "run"))).alias("runs"))
        .select("hash", "size", F.slice("runs", 1, F.greatest(places, F.lit(0)).cast("int")).alias("runs"))
        .select("hash", "size", F.explode("runs.run").alias("run"))
        .join(texts.select("hash", "first"), "hash")
    )


def _confirmed(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links (``hash`` and ``earlier``) between lines that are nearly equal."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([nearly_equal(x, y) for x, y in zip(a, b, strict=True)], dtype="bool")

    earlier = texts.select(F.col("hash").alias("earlier"), F.col("words").alias("earlier_words"))
    pairs = links.select("hash", "earlier").distinct().checkpoint()
    # Thousands of copies may follow one line.
    return (
        salted_join(pairs, earlier, "earlier", "inner", ["hash"], buckets=64)
        .join(texts.select("hash", "words"), "hash")
        .where(near("words", "earlier_words"))
        .select("hash", "earlier")
        .checkpoint()
    )


def _variant_links(texts: DataFrame) -> DataFrame:
    """Near copies of the earliest line with which they share a variant."""

    @F.pandas_udf("array<long>")
    def variants(lines: pd.Series) -> pd.Series:
        return pd.Series(list(gap_variants([x.split() for x in lines]).view(np.int64)))

    every = texts.select("hash", "first", F.explode(F.array_distinct(variants("words"))).alias("variant"))
    # Most variants stand alone. They are counted, but neither kept nor joined.
    several = every.groupBy("variant").count().where("count > 1").select("variant").checkpoint()
    found = attach(every, several, "variant", salt_cols=["hash"]).checkpoint()
    earliest = (
        found.groupBy("variant")
        .agg(F.min(F.struct("first", "hash")).alias("earliest"))
        .select("variant", F.col("earliest.hash").alias("earlier"))
    )
    links = salted_join(found.select("hash", "variant"), earliest, "variant", "inner", ["hash"], buckets=64)
    return _confirmed(links.where("hash != earlier"), texts)


def _edited_copies(documents: DataFrame, words: int) -> DataFrame:
    """``hash`` of the lines that nearly equal an earlier line that stays.

    Lines linked by a variant are taken to go, and the others are settled among
    themselves. Lines whose links all lead to lines that went join the others then,
    and these are settled anew.
    """
    texts = _suspects(documents, words)
    links = _variant_links(texts)
    followers = links.select(F.col("hash").alias("earlier")).distinct()
    links = links.join(followers, "earlier", "left_anti").checkpoint()
    while True:
        linked = links.select("hash").distinct().checkpoint()
        others = texts.join(bounded_broadcast(linked, BROADCAST_MAX_ROWS), "hash", "left_anti")
        gone = _edited_among(_still_suspect(others)).checkpoint()
        kept = links.join(gone.select(F.col("hash").alias("earlier")), "earlier", "left_anti")
        copies = kept.select("hash").distinct().checkpoint()
        lost = links.join(copies, "hash", "left_anti").checkpoint()
        if lost.isEmpty():
            return gone.union(copies)
        links = links.join(copies, "hash", "left_semi").checkpoint()


def _edited_among(texts: DataFrame) -> DataFrame:
    """``hash`` of those of the lines that nearly equal an earlier one of them that stays."""
    marked = _marked(texts).checkpoint()
    others = marked.select(
        "run",
        F.col("hash").alias("earlier"),
        F.col("first").alias("earlier_first"),
        F.col("size").alias("earlier_size"),
    )

    def with_all_earlier(lines: DataFrame) -> DataFrame:
        return _confirmed(
            lines.join(others, "run")
            .where("earlier_first < first")
            .where(f"abs(size - earlier_size) <= least(size, earlier_size) div {MIN_WORDS_EDITED}"),
            texts,
        )

    earliest = marked.groupBy("run").agg(F.min(F.struct("first", "hash")).alias("earliest"))
    links = marked.join(earliest.select("run", F.col("earliest.hash").alias("earlier")), "run")
    quick = _confirmed(links.where("hash != earlier"), texts)
    slow = with_all_earlier(marked.join(quick, "hash", "left_anti"))
    links = quick.union(slow)
    # Lines without an earlier near copy stay. Most others are near one of them, and go.
    followers = links.select("hash").distinct()
    first = links.join(followers.select(F.col("hash").alias("earlier")), "earlier", "left_anti")
    gone = first.select("hash").distinct().checkpoint()
    open_ = followers.join(gone, "hash", "left_anti").checkpoint()
    if open_.isEmpty():
        return gone
    # The rest follow lines that may go themselves, so all their earlier near copies count.
    links = with_all_earlier(marked.join(open_, "hash", "left_semi"))
    return gone.union(_settle(links, gone))


def _settle(links: DataFrame, gone: DataFrame) -> DataFrame:
    """Which lines go, if each goes that has a link to an earlier line that stays.

    ``gone`` names lines without links here that go. Each turn settles the lines whose
    earlier ones are settled, at least the earliest.
    """
    settled = links.select("hash").where("false")
    links = links.join(gone.select(F.col("hash").alias("earlier")), "earlier", "left_anti")
    open_ = links.select("hash").distinct().checkpoint()
    while not open_.isEmpty():
        # A link to a line that is neither open nor gone leads to one that stays.
        waiting = open_.select(F.col("hash").alias("earlier"))
        goes = links.join(waiting, "earlier", "left_anti").select("hash").distinct().checkpoint()
        settled = settled.union(goes).checkpoint()
        links = (
            links.join(goes, "hash", "left_anti")
            .join(goes.select(F.col("hash").alias("earlier")), "earlier", "left_anti")
            .checkpoint()
        )
        # Whoever has lost all links stays.
        open_ = links.select("hash").distinct().checkpoint()
    return settled


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``row`` (see ``_row``) and ``lines``, the numbers of its lines that repeat others.

    Earlier means a smaller doc_id, then a smaller line number (from 0).
    """
    lines = _hashed_lines(documents).checkpoint()
    firsts = (
        lines.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "row", "line")).alias("first"), F.count("*").alias("places"))
        .checkpoint()
    )
    words = lines.agg(F.sum("size")).first()[0] or 0
    edited = _edited_copies(documents, words).withColumn("edited", F.lit(True)).checkpoint()
    judged = firsts.join(edited, "hash", "left").where("edited or places > 1")
    is_first = (F.col("row") == F.col("first.row")) & (F.col("line") == F.col("first.line"))
    return (
        lines.select("row", "line", "hash")
        .join(judged.select("hash", "first", "edited"), "hash")
        .where(F.col("edited").isNotNull() | ~is_first)
        .groupBy("row")
        .agg(F.collect_set("line").alias("lines"))
    )


def _deduped(documents: DataFrame) -> DataFrame:
    """``document`` as it was, its new ``text``, and ``cut``: the lines it lost."""
    lines = F.split("document.text", "\n")
    places = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(places, "lines"), lambda i: F.get(lines, i))
    spark = documents.sparkSession
    with shuffles_freed(spark), small_batches(spark):
        repeated = repeated_lines(documents).checkpoint()
    # Own columns can't clash with any inside the struct.
    return (
        documents.select(F.struct("*").alias("document"), _row(documents).alias("row"))
        .join(bounded_broadcast(repeated, max_rows=1_000_000), "row", "left")
        .select(
            "document",
            F.when(F.col("lines").isNull(), F.col("document.text"))
            .otherwise(F.array_join(kept, "\n"))
            .alias("text"),
            F.coalesce(F.array_sort("lines"), F.array().cast("array<int>")).alias("cut"),
        )
    )


def _columns(documents: DataFrame) -> list[Column]:
    return [F.col("text") if x == "text" else F.col("document")[x].alias(x) for x in documents.columns]


def dedup_lines(documents: DataFrame) -> DataFrame:
    """All documents, with repeated lines cut from ``text`` and listed in ``cut_lines``.

    The first of equal or nearly equal lines stays, and a line only goes if one that stays
    is equal or near. Lines are numbered from 0 as they stood. Null and empty texts stay as
    they are, and all other columns too, but for one named ``cut_lines``. Rows that agree in
    doc_id and text count as one document and lose the same lines.
    """
    others = _columns(documents.drop("cut_lines"))
    return _deduped(documents).select(*others, F.col("cut").alias("cut_lines"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines; those with nothing else left are dropped.

    A document that had no words to begin with stays.
    """
    emptied = (F.size("cut") > 0) & ~F.col("text").rlike(r"\S")
    return _deduped(documents).where(~emptied).select(*_columns(documents))
