"""Lexical search against a plain calculation of every document's score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(x): chr(x + 32) for x in range(ord("A"), ord("Z") + 1)})


def brute_force(documents, items, k):
    counts = [(i, Counter(TERM.findall((x or "").translate(SMALL)))) for i, x in documents]
    counts = [(i, x) for i, x in counts if x]
    number, length = len(counts), sum(sum(x.values()) for _, x in counts)
    holding = Counter(t for _, x in counts for t in x)
    rows = []
    for item, text in items:
        wanted = Counter(TERM.findall((text or "").translate(SMALL)))
        scores = []
        for doc_id, found in counts:
            m = 100 - 25 + 25 * sum(found.values()) * number // length
            score = 0
            for term, times in wanted.items():
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[term] + 1)))
                tf = found[term]
                score += times * weight * (1_000_000_000 * tf // (1000 * tf + 12 * m)) if tf else 0
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made-up texts whose words are rare or common, with copies, nulls and a long text."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Ä", "ß1", "É"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return " ".join(draw.choices(words, weights, k=n)).replace("w1 ", "W1, ")

    documents = [(i, text(draw.randint(1, 60))) for i in range(600)]
    documents += [(1000 + i, documents[i][1]) for i in range(30)]
    documents += [(2000, None), (2001, ""), (2002, " .;"), (2003, text(20_000)), (2004, "ÄSSE")]
    items = [(i, text(draw.randint(1, 30))) for i in range(25)]
    items += [(30, None), (31, "nowhere"), (32, "w300 w301 w300"), (None, "w0"), (33, documents[5][1])]
    return documents, items


@pytest.mark.parametrize(("k", "block"), [(20, 4096), (3, 64), (1000, 100)])
def test_search_equals_brute_force(spark, texts, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 17)
    documents, items = texts
    got = lexical_search.search_documents(
        spark,
        spark.createDataFrame([(*x, 0) for x in documents], "doc_id long, text string, score int"),
        spark.createDataFrame([(*x, "") for x in [*items, items[0]]], "item_id long, text string, rank string"),
        k,
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute_force(documents, items, k)))


def test_short_lists_alone_and_long_lists_alone(spark, monkeypatch, texts):
    documents, items = texts
    want = sorted(map(str, brute_force(documents, items, 5)))
    frames = (
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    for short in (0.5, 10**9):
        monkeypatch.setattr(lexical_search, "SHORT", short)
        got = lexical_search.search_documents(spark, *frames, 5)
        assert sorted(map(str, map(tuple, got.collect()))) == want


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    for pair in ((documents.limit(0), items), (documents, items.limit(0))):
        assert lexical_search.search_documents(spark, *pair, 5).count() == 0
