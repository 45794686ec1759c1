"""Packs documents into training sequences of power-of-two lengths, without padding.

The tokens of a document are cut as its length is written in binary: as many pieces of
the longest length as fit, then one piece for each power of two in what is left. A piece
is a sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of equal length are stored together, one folder for each length, so a training
step can fill its batch from one bucket.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies part a text into words before they join bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens gathered in a task before they are passed on.
PASSED_ON = 1 << 22

SEQUENCES = (
    "doc_id long, start long, length int, tokens binary, doc_tokens long, sequence_id long"
)


def _ranks(tokenizer: str) -> dict[bytes, int] | None:
    """Bytes and id of each token, if ids rise in the order in which bytes are joined."""
    stored = json.loads(tokenizer)
    model, parting = stored["model"], stored["pre_tokenizer"] or {}
    plain = parting.get("type") == "ByteLevel" and parting["use_regex"]
    if model["type"] != "BPE" or not plain or parting["add_prefix_space"] or stored["normalizer"]:
        return None
    # Bytes with a printable character stand for themselves, the others follow from 256.
    shown = [x for x in range(256) if chr(x).isprintable() and chr(x) != " "]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
    joined = ["".join(x) if isinstance(x, list) else x.replace(" ", "") for x in model["merges"]]
    ids = [model["vocab"][x] for x in joined]
    if ids != list(range(256, 256 + len(ids))):
        return None
    special = {x["content"] for x in stored["added_tokens"]}
    return {bytes(map(byte_of.get, x)): i for x, i in model["vocab"].items() if x not in special}


class Encoder:
    """Token ids as the tokenizer file defines them.

    Most byte-level files can be run by tiktoken, which is several times faster and gives
    the same ids. Other files, and texts that it can't part, go to their own library.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(tokenizer_file)
        ranks = _ranks(self.exact.to_str())
        special = {x.content: i for i, x in self.exact.get_added_tokens_decoder().items()}
        self.fast = ranks and Encoding(
            tokenizer_file, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of white space too long for its pattern
                pass
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(1)
def load_encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(tokenizer_file)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """The lengths into which a document of so many tokens is cut, longest first."""
    rest = tokens % longest
    powers = [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]
    return [longest] * (tokens // longest) + powers


def cut_documents(
    documents: DataFrame, tokenizer_file: str, longest: int = 1024, end_id: int = 0
) -> DataFrame:
    """The sequences of all documents: each a piece of one document, of length 2**i.

    ``documents`` has doc_id and text. The tokens of a text are followed by ``end_id``; a
    null or empty text has that token alone. ``tokens`` holds the ids of a sequence as
    little-endian 32-bit numbers, ``start`` how many of its document stand before it and
    ``doc_tokens`` how many that has in all. A ``sequence_id`` is unique, but not
    consecutive. Repeated rows are packed each on their own, and other columns ignored.
    ``longest`` is a power of two. The tokenizer file must be readable on every executor.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 33
        end = np.array([end_id], np.uint32)

        def packed(ids: pa.Array, tokens: list[np.ndarray]) -> pa.RecordBatch:
            cuts = [piece_lengths(len(x), longest) for x in tokens]
            lengths = np.array([y for x in cuts for y in x], np.int64)
            document = np.repeat(np.arange(len(cuts)), [len(x) for x in cuts])
            sizes = np.array([len(x) for x in tokens])
            stops = np.cumsum(lengths)
            starts = stops - lengths - (np.cumsum(sizes) - sizes)[document]
            offsets = np.append(0, 4 * stops).astype(np.int64)
            stored = pa.py_buffer(np.concatenate(tokens).astype("<u4").tobytes())
            binary = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.tobytes()), stored]
            )
            return pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(document)),
                    pa.array(starts),
                    pa.array(lengths.astype(np.int32)),
                    binary.cast(pa.binary()),
                    pa.array(sizes[document]),
                    pa.array(next_id + np.arange(len(lengths))),
                ],
                names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id"],
            )

        for batch in batches:
            first, held, tokens = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                tokens.append(np.append(encoder.encode(text.as_py() or ""), end))
                held += len(tokens[-1])
                if held >= PASSED_ON or i == len(batch) - 1:
                    found = packed(batch.column(0).slice(first, len(tokens)), tokens)
                    next_id += len(found)
                    yield found
                    first, held, tokens = i + 1, 0, []

    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, SEQUENCES)


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Store sequences in the new folder ``path``, with a folder for each length."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str, length: int | None = None) -> DataFrame:
    """Stored sequences, or only the bucket of one length; other buckets aren't opened."""
    stored = spark.read.schema(SEQUENCES).parquet(path)
    return stored if length is None else stored.where(F.col("length") == length)
