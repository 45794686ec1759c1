"""Packed sequences hold every token once, in pieces whose lengths are powers of two."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing

# Made up: odd white space, other scripts, a special token's text, and a long text.
TEXTS = [
    None,
    "",
    "It's a test, isn't it?  Two spaces\n\n\tand tabs 1234 ",
    "Größe, 東京 и ещё <|endoftext|> \U0001f600",
    "word " * 5000,
    " " * 1_000_000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_give_the_tokens_back(spark, workdir, tokenizer_file):
    rows = [(i, x, "clash") for i, x in enumerate(TEXTS)] + [(2, TEXTS[2], None), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    packing.write_sequences(packing.cut_documents(documents, tokenizer_file, longest=256), workdir)
    found = packing.read_sequences(spark, workdir).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert len({x["sequence_id"] for x in found}) == len(found)
    pieces = defaultdict(list)
    for x in found:
        ids = np.frombuffer(x["tokens"], "<u4").tolist()
        assert len(ids) == x["length"] <= 256 and x["length"].bit_count() == 1
        pieces[x["doc_id"]].append((x["start"], x["doc_tokens"], ids))
    assert pieces[2][0] in pieces[2][1:]  # the repeated row is packed twice
    pieces[2] = [x for i, x in enumerate(sorted(pieces[2])) if i % 2]
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        got = []
        for start, total, ids in sorted(pieces[doc_id]):
            assert start == len(got) and total == len(want)
            got += ids
        assert got == want

    bucket = packing.read_sequences(spark, workdir, length=16)
    assert {x["length"] for x in bucket.collect()} == {16}
    with pytest.raises(ValueError):
        packing.cut_documents(documents, tokenizer_file, longest=1000)


def test_a_document_is_cut_as_its_length_is_written():
    assert packing.piece_lengths(2 * 1024 + 13, 1024) == [1024, 1024, 8, 4, 1]
    assert packing.piece_lengths(1024, 1024) == [1024]
    assert packing.piece_lengths(1, 1024) == [1]


def test_other_tokenizer_files_work_too(tokenizer_file):
    other = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    encoder = packing.Encoder(other)
    want = Tokenizer.from_file(other).encode("Some Words", add_special_tokens=False).ids
    assert encoder.fast is None and encoder.encode("Some Words").tolist() == want


def test_no_documents_give_no_sequences(spark, tokenizer_file):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert packing.cut_documents(nothing, tokenizer_file).count() == 0
