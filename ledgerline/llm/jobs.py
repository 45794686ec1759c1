"""Ready-to-run jobs over the tables of a data folder.

Each takes (spark, data_dir), applies one operator with production parameters to
its whole table, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    exact_search,
    lexical_search,
    line_dedup,
    mixing,
    nearest_neighbours,
    packing,
    pieces,
    quality,
    sharding,
    simhash,
    toxicity,
)
from ledgerline.session import fresh_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the reviewed ones."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels"), ~held_out)
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the reviewed ones."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, _table(spark, data_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every 50th vector with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return exact_search.search_top_k(vectors, "vec_id % 50 = 0", k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all other vectors for every 100th vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours.search_nearest(vectors, "vec_id % 100 = 0", k=10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with their place in the shard."""
    documents = _table(spark, data_dir, "documents")
    return sharding.shard_documents(documents, 40, fresh_path(spark, "slot-map")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix half as large again as the corpus, with sources weighted 3, 1, 2 in turn.

    No source, and no document, is taken more than twice.
    """
    return mixing.mix(_table(spark, data_dir, "documents"), (3, 1, 2), share=1.5, most=2)


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(documents)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def model_file() -> str:
    """The SentencePiece model that jobs use, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece tokens of every document, with the next two best segmentations."""
    return pieces.encode_documents(_table(spark, data_dir, "documents"), model_file(), n_best=3)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    documents, items = (_table(spark, data_dir, x) for x in ("documents", "benchmark"))
    return lexical_search.search_documents(spark, documents, items, k=20)


def tokenizer_file() -> str:
    """The byte-level tokenizer that jobs use, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into stored sequences of up to 1024 tokens, and describe these."""
    path = fresh_path(spark, "sequences")
    documents = _table(spark, data_dir, "documents")
    packing.write_sequences(packing.cut_documents(documents, tokenizer_file(), longest=1024), path)
    return packing.read_sequences(spark, path).select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        # Each sequence is one piece.
        F.lit(0).cast("long").alias("offset"),
    )
