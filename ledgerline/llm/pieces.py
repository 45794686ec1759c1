"""SentencePiece encoding with the n best segmentations, and exact decoding.

All ways to cut a text into vocabulary pieces form a lattice. A forward Viterbi pass
gives the best score of every prefix. An A* search then runs backward from the end
with those scores as its heuristic. They are exact, so it meets whole segmentations
in order of their score and never follows a worse one first.

No piece of the vocabulary crosses from a word to the space or line break behind it.
The lattice therefore falls apart into words, which repeat all the time. numpy runs the
forward pass on all new words of a batch at once, and their best paths are kept. The n
best segmentations of a text combine those of its words. Only the n - 1 words that lose
least by a change can take part, so only they are searched backward.

Characters that the vocabulary lacks are written as their UTF-8 bytes, so decoding
gives back any text exactly.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rolling_hash import INVERSE, powers, running_hashes

SPACE = "▁"  # stands for a space in the vocabulary
# No valid text holds this character, so it can mark where words part.
CUT = "\udc00"
# Words whose best segmentation a worker keeps, and the longest that numpy searches.
KEPT_WORDS = 1 << 19
WIDEST = 40
# Scores are log-probabilities in whole millionths, so that equal ones stay equal.
UNIT = 1_000_000
UNKNOWN_PENALTY = 10 * UNIT
NEVER = -(1 << 60)

# Score of the best segmentation, what the second best loses, and the best one's tokens.
Best = tuple[int, int, bytes]

ENCODED = (
    "doc_id long, tokens array<int>, restored boolean, score double, alternatives array<struct<"
    "score: double, changes: array<struct<at: int, removed: int, tokens: array<int>>>>>"
)


def _codes(words: list[str], size: int) -> np.ndarray:
    """A row of character codes, from 1, for each word; 1 fills up the row."""
    return np.array(words, f"<U{size}").view(np.uint32).reshape(-1, size).astype(np.uint64) + 1


class PieceModel:
    """The vocabulary of a SentencePiece model file, with a score for each piece."""

    def __init__(self, model_file: str, n_best: int) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.vocabulary: dict[str, tuple[int, int]] = {}
        scores = [model.get_score(i) for i in range(len(pieces))]
        # Merge ranks (0, -1, -2, ...) become log-probabilities by Zipf's law.
        ranked = all(x <= 0 and x == int(x) for x in scores)
        for i, piece in enumerate(pieces):
            text = piece.replace(SPACE, " ").encode()
            if model.is_byte(i):
                text = bytes([int(piece[3:5], 16)])
                self.byte_ids[text[0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                text = b""
            else:
                score = -log(1 - scores[i]) if ranked else scores[i]
                self.vocabulary[piece] = (round(UNIT * score), i)
            self.bytes_of.append(text)
        self.unknown = min(x for x, _ in self.vocabulary.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.vocabulary))
        self.separable = not any(re.search(rf"[^{SPACE}]{SPACE}|.\n", x) for x in self.vocabulary)
        by_hash = sorted(
            (int(running_hashes(_codes([piece], len(piece)))[0, -1]), *found)
            for piece, found in self.vocabulary.items()
        )
        self.hashes = np.array([x[0] for x in by_hash] + [0], np.uint64)
        self.scores = np.array([x[1] for x in by_hash] + [0], np.int64)
        self.ids = np.array([x[2] for x in by_hash] + [0], np.int64)
        # Where a piece may start: each beginning of a piece, with the piece if it is one.
        self.beginnings: dict[str, tuple[int, int] | tuple[()]] = {
            piece[:i]: () for piece in self.vocabulary for i in range(1, len(piece))
        }
        self.beginnings |= self.vocabulary
        self.n_best = n_best
        self.kept: dict[str, Best] = {}
        self.alternatives_of = lru_cache(1 << 14)(self.n_best_of)

    def _edges(self, word: str, start: int) -> list[tuple[int, int, int | str]]:
        """The pieces that fit at ``start``: where they stop, their score and id."""
        edges: list[tuple[int, int, int | str]] = []
        find = self.beginnings.get
        for stop in range(start + 1, len(word) + 1):
            found = find(word[start:stop])
            if found is None:
                break
            if found:
                edges.append((stop, *found))
        if not edges or edges[0][0] != start + 1:
            edges.append((start + 1, self.unknown, word[start]))
        return edges

    def _learn(self, words: set[str]) -> None:
        """Run the forward pass on the words that are not kept yet."""
        new = words.difference(self.kept)
        if len(self.kept) + len(new) > KEPT_WORDS:
            self.kept.clear()
            new = words
        by_width = defaultdict(list)
        for word in new:
            by_width[-(-len(word) // 4) * 4].append(word)
        for width, group in by_width.items():
            if width <= WIDEST:
                self.kept.update(zip(group, self._best_paths(group, width), strict=True))
            else:
                self.kept.update((word, self._best_path(word)) for word in group)

    def _best_paths(self, words: list[str], size: int) -> list[Best]:
        """The Viterbi search over words of up to ``size`` characters, side by side."""
        sums, back = running_hashes(_codes(words, size)), powers(INVERSE, size)
        first = np.full((size + 1, len(words)), NEVER, np.int64)
        second, came, used = first.copy(), np.zeros_like(first), np.zeros_like(first)
        first[0] = 0
        for start in range(size):
            for stop in range(start + 1, min(start + self.longest, size) + 1):
                part = (sums[:, stop] - sums[:, start]) * back[start]
                found = np.searchsorted(self.hashes[:-1], part)
                known = self.hashes[found] == part
                at = np.flatnonzero(known)
                score, piece = self.scores[found[at]], self.ids[found[at]]
                if stop == start + 1 and len(at) < len(words):
                    score, piece = np.full(len(words), self.unknown), np.full(len(words), -1)
                    score[at], piece[at] = self.scores[found[at]], self.ids[found[at]]
                    at = np.arange(len(words))
                total, old = first[start, at] + score, first[stop, at]
                better = total > old
                rival = np.where(better, np.maximum(old, second[start, at] + score), total)
                second[stop, at] = np.maximum(second[stop, at], rival)
                first[stop, at] = np.where(better, total, old)
                came[stop, at[better]], used[stop, at[better]] = start, piece[better]
        ends = (np.array(list(map(len, words))), np.arange(len(words)))
        best, lost = first[ends].tolist(), (first[ends] - second[ends]).tolist()
        paths = []
        for word, stops, pieces in zip(words, came.T.tolist(), used.T.tolist(), strict=True):
            place, path = len(word), ()
            while place:
                piece = pieces[place]
                place = stops[place]
                path = (piece if piece >= 0 else word[place], path)
            paths.append(self._ids(path))
        return list(zip(best, lost, paths, strict=True))

    def _best_path(self, word: str) -> Best:
        """The same search for one long word."""
        size = len(word)
        first, second = [0] + [NEVER] * size, [NEVER] * (size + 1)
        came: list[tuple] = [()] * (size + 1)
        for start in range(size):
            for stop, score, piece in self._edges(word, start):
                total = first[start] + score
                if total > first[stop]:
                    second[stop] = max(first[stop], second[start] + score)
                    first[stop], came[stop] = total, (start, piece)
                elif total > second[stop]:
                    second[stop] = total
        path: tuple = ()
        while size:
            size, piece = came[size]
            path = (piece, path)
        return first[-1], first[-1] - second[-1], self._ids(path)

    def n_best_of(self, word: str) -> list[tuple[int, bytes]]:
        """What each of the n best segmentations loses against the best, and its tokens."""
        size = len(word)
        best = [0] + [NEVER] * size
        arriving: list[list[tuple[int, int, int | str]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            for stop, score, piece in self._edges(word, start):
                arriving[stop].append((start, score, piece))
                best[stop] = max(best[stop], best[start] + score)

        # Entries: -(score so far + best score of the rest), turn, place, score, pieces.
        # Among equals the latest comes first, which leads straight to the start.
        heap: list[tuple[int, int, int, int, tuple]] = [(-best[size], 0, size, 0, ())]
        turn, found = 0, []
        while heap and len(found) < self.n_best:
            total, _, place, behind, path = heappop(heap)
            if not place:
                found.append((best[size] + total, self._ids(path)))
                continue
            for start, score, piece in arriving[place]:
                turn -= 1
                so_far = behind + score
                heappush(heap, (-(so_far + best[start]), turn, start, so_far, (piece, path)))
        # The Viterbi search may have picked another one of several equals.
        chosen = self.kept[word][2]
        return [(0, chosen), *(x for x in found if x[1] != chosen)][: self.n_best]

    def _ids(self, path: tuple) -> bytes:
        ids: list[int] = []
        while path:
            piece, path = path
            if isinstance(piece, int):
                ids.append(piece)
            else:  # a plain space here is a written SPACE character
                ids += [self.byte_ids[x] for x in (SPACE if piece == " " else piece).encode()]
        return array("i", ids).tobytes()

    def _words(self, text: str) -> list[str]:
        """The text in its written form, parted before each run of spaces and line break."""
        if not text:
            return []
        if SPACE in text:
            text = text.translate({ord(" "): SPACE, ord(SPACE): " "})
        else:
            text = text.replace(" ", SPACE)
        if not self.separable:
            return [SPACE + text]
        # A cut behind a space stands inside a run of spaces, which pieces may span.
        text = (SPACE + text.replace(SPACE, CUT + SPACE)).replace(SPACE + CUT, SPACE)
        return text.replace("\n", CUT + "\n").split(CUT)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, float, list]]:
        """For each text: tokens of the best segmentation, its score, and the next best ones.

        Each of those is its score and its changes to the best: a place in the tokens,
        how many of them go, and the tokens that replace them.
        """
        texts_words = [self._words(x) for x in texts]
        self._learn(set().union(*texts_words))
        return [self._combine(x) for x in texts_words]

    def _combine(self, words: list[str]) -> tuple[np.ndarray, float, list]:
        if not words:
            return np.zeros(0, np.int32), 0.0, []
        scores, losses, tokens = zip(*map(self.kept.__getitem__, words), strict=True)
        score = sum(scores)

        # Mixes of the words' segmentations: the loss, and each word that differs.
        mixes: list[tuple[int, tuple]] = [(0, ())]
        left = list(losses)
        for _ in range(min(self.n_best - 1, len(words))):
            at = left.index(min(left))
            left[at] = -NEVER * 4
            options = self.alternatives_of(words[at])
            more = (
                (lost + extra, (*picks, (at, new)) if i else picks)
                for lost, picks in mixes
                for i, (extra, new) in enumerate(options)
            )
            mixes = nsmallest(self.n_best, more)
        alternatives = [
            (
                (score - lost) / UNIT,
                [
                    (
                        sum(map(len, tokens[:at])) // 4,
                        len(tokens[at]) // 4,
                        np.frombuffer(new, np.int32).tolist(),
                    )
                    for at, new in sorted(picks)
                ],
            )
            for lost, picks in mixes[1:]
        ]
        return np.frombuffer(b"".join(tokens), np.int32), score / UNIT, alternatives

    def decode(self, tokens: Iterable[int]) -> str:
        """The text that the tokens were made from."""
        raw = b"".join(map(self.bytes_of.__getitem__, tokens))
        return raw.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def load_model(model_file: str, n_best: int) -> PieceModel:
    """One model per worker process, so that batches share what it keeps."""
    return PieceModel(model_file, n_best)


def encode_documents(documents: DataFrame, model_file: str, n_best: int) -> DataFrame:
    """Tokens of every whole text: doc_id, tokens, restored, score and alternatives.

    ``restored`` says whether decoding the tokens gave the very text back.

    ``alternatives`` holds the next ``n_best`` - 1 segmentations, best first, each as
    its score and its changes to ``tokens`` (at, removed, tokens). The model file must
    be readable under this path on every executor. Null and empty texts have no tokens;
    repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file, n_best)
        schema = _arrow_schema()
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                texts = [x or "" for x in part.column(1).to_pylist()]
                found = model.encode(texts)
                restored = [model.decode(x[0].tolist()) == text for x, text in zip(found, texts, strict=True)]
                offsets = np.cumsum([0, *(len(x[0]) for x in found)], dtype=np.int32)
                tokens = np.concatenate([x[0] for x in found])
                alternatives = [
                    [
                        {
                            "score": score,
                            "changes": [
                                {"at": at, "removed": removed, "tokens": new}
                                for at, removed, new in changes
                            ],
                        }
                        for score, changes in x[2]
                    ]
                    for x in found
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)),
                        pa.array(restored),
                        pa.array([x[1] for x in found], pa.float64()),
                        pa.array(alternatives, schema),
                    ],
                    names=["doc_id", "tokens", "restored", "score", "alternatives"],
                )

    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, ENCODED)


def _arrow_schema() -> pa.DataType:
    change = pa.struct(
        [("at", pa.int32()), ("removed", pa.int32()), ("tokens", pa.list_(pa.int32()))]
    )
    return pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))


def decoder(model_file: str) -> Callable:
    """A column function from an array of tokens to its text; null gives an empty text."""
    @F.pandas_udf("string")
    def decode(tokens: pd.Series) -> pd.Series:
        model = load_model(model_file, 1)
        return pd.Series([model.decode(() if x is None else x.tolist()) for x in tokens])

    return decode
