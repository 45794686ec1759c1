"""The text and vector operators against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format,
    exact_search,
    line_dedup,
    mixing,
    nearest_neighbours,
    pieces,
    quality,
    sharding,
    simhash,
    toxicity,
)
from ledgerline.llm.components import connected_components
from ledgerline.session import SMALL_BATCH, shuffles_freed

DOCS = "doc_id long, text string, source string, score string"


def _words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, nulls, empty and long ones, and a clashing column."""
    long = _words(400, 1)
    line = _words(12, 2)
    near = line.rsplit(" ", 1)[0] + " changed"
    rows = [(i, _words(30, 100 + i), "ab"[i % 2], "x") for i in range(20)]
    rows += [
        (30, long, "a", None),
        (31, long, None, "x"),
        (32, long + " tail", "b", "x"),
        (33, None, "a", "x"),
        (34, "", "a", "x"),
        (35, f"{line}\nown words of this text stay", "a", "x"),
        (36, f"{near}\nshort", "a", "x"),
        (36, f"{near}\nshort", "a", "x"),
        (37, _words(30_000, 3), "b", "x"),
    ]
    return spark.createDataFrame(rows, DOCS).cache()


def _vectors(spark):
    draw = np.random.default_rng(0)
    rows = [(i, draw.normal(size=20).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)]  # copies, so scores tie
    odd = [None, [], [None] * 20, [math.nan] * 20, [0.0] * 20, [1.0, 2.0]]
    rows += [(1000 + 100 * i, x) for i, x in enumerate(odd)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_exact_search_equals_brute_force(spark):
    rows, vectors = _vectors(spark)
    got = exact_search.search_top_k(vectors, "vec_id % 50 = 0", k=5).collect()
    known = [(i, np.floor(256 * np.array(x)).astype(int)) for i, x in rows[:320]]
    known.append((1400, np.zeros(20, int)))
    want = []
    for i, x in known:
        if i % 50 == 0:
            scores = sorted((-int(x @ y), j) for j, y in known if j != i)[:5]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, start=1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_nearest_neighbours_equal_brute_force(spark):
    rows, vectors = _vectors(spark)
    got = nearest_neighbours.search_nearest(vectors, "vec_id % 100 = 0", k=10).collect()
    known = [(i, np.array(x)) for i, x in rows[:320]]
    want = []
    for i, x in known:
        if i % 100 == 0:
            near = sorted((math.sqrt(((x - y) ** 2).sum()), j) for j, y in known if j != i)[:10]
            want += [(i, rank, j) for rank, (_, j) in enumerate(near, start=1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == sorted(want)


def test_fingerprint_groups_equal_brute_force(spark, documents):
    got = simhash.near_duplicate_groups(documents, shingle_words=3).collect()
    assert len(got) == documents.count()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in got}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            near = [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3]
            group[i] = min(group[j] for j in near)
    assert {r.doc_id: r.component_id for r in got} == group
    assert group[31] == 30 and group[34] == 33 and prints[33] == 0


def test_components_join_a_long_chain(spark):
    links = spark.createDataFrame([*pairwise(range(40)), (100, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len({roots[i] for i in range(40)}) == 1
    assert roots[100] == roots[101] != roots[0]


def test_repeated_lines_are_cut_once(documents):
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(documents).collect()}
    assert rows[31].text == "" and rows[31].cut_lines == [0]
    assert rows[32].text == "" and rows[30].cut_lines == []  # one word more than document 30
    assert rows[36].text == "short" and rows[35].cut_lines == []
    assert rows[33].text is None and rows[34].text == ""
    kept = {r.doc_id for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert kept == set(rows) - {31, 32}


def test_short_lines_are_compared_too(spark):
    texts = ["Contents\n\nAll rights reserved.", "Contents\n\nAll  rights reserved.\nAll rights", "\n"]
    rows = line_dedup.dedup_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    cut = {r.doc_id: (r.text, r.cut_lines) for r in rows.collect()}
    assert cut == {0: (texts[0], []), 1: ("\nAll rights", [0, 2]), 2: ("\n", [])}


def test_the_end_of_a_chain_of_near_lines_stays(spark):
    """Of made-up lines that each change two words of the one before, every third is far enough."""
    line = [f"w{i}" for i in range(20)]
    rows = []
    for i in range(8):
        line[2 * i : 2 * i + 2] = [f"new{i}", f"other{i}"]
        rows.append((i, " ".join(line), "x", "x", "x"))
    chain = spark.createDataFrame(rows, "doc_id long, text string, _row string, lines string, cut_lines string")
    kept = line_dedup.drop_repeated_lines(chain)
    assert kept.columns == chain.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3], rows[6]]


def test_line_dedup_reads_the_texts_once_to_find_shared_runs(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    texts = spark.range(40).select(F.format_string("the made up line number %d", "id").alias("text"))
    with shuffles_freed(spark):
        line_dedup._shared_runs(texts.select(counted("text").alias("text")), bits=24, turn=0).destroy()
    assert seen.value == 40


def test_line_dedup_takes_texts_in_small_batches(spark, monkeypatch):
    """However many rows a partition has, Python holds few whole texts at once."""
    sizes = spark.sparkContext.accumulator(0)
    hashed = line_dedup._hashed_lines

    def watched(documents):
        def look(batches):
            for batch in batches:
                sizes.add(len(batch) > SMALL_BATCH)
                yield batch

        return hashed(documents.mapInArrow(look, documents.schema))

    monkeypatch.setattr(line_dedup, "_hashed_lines", watched)
    texts = spark.range(3000, numPartitions=1).selectExpr("id doc_id", "concat('made up ', id) text")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert line_dedup.dedup_lines(texts).count() == 3000
    assert sizes.value == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_gathered_batches_end_with_long_texts():
    def sizes(text):
        batches = [pa.record_batch({"text": [text] * 10})] * 9
        return [len(x) for x in line_dedup._gathered(iter(batches), rows=40)]

    assert sizes("short") == [40, 40, 10]
    assert sizes("x" * (line_dedup._LOOKUP_BYTES // 20)) == [20, 20, 20, 20, 10]


@pytest.mark.parametrize("words", [10, 11, 17, 18, 34])
def test_one_edit_is_found_at_every_place(words):
    """Near lines differ in few runs, wherever the edit is."""
    line = _words(words, words).split()
    for at in range(words):
        for new in ([], ["new"], ["new", line[at]]):
            other = line[:at] + new + line[at + 1 :]
            runs = [set(line_dedup.numbered_runs(x).tolist()) for x in (line, other)]
            assert len(runs[0]) == words + 2 and len(runs[1]) == len(other) + 2
            assert max(len(runs[0] - runs[1]), len(runs[1] - runs[0])) <= line_dedup.RUN
            assert line_dedup.word_edits(line, other) == 1
            assert line_dedup.nearly_equal(" ".join(line), " ".join(other))
    assert not line_dedup.nearly_equal("a b c d", "x b c y")
    assert not line_dedup.nearly_equal("a b", "a b c d")


@pytest.mark.parametrize("words", [3, 7, 8, 9, 30])
def test_one_edit_at_an_end_leaves_a_common_variant(words):
    line = _words(words, words).split()
    variants = set(line_dedup.gap_variants([line])[0].tolist())
    for at in range(words):
        for new in ([], ["new"], ["new", line[at]]):
            other = line_dedup.gap_variants([line[:at] + new + line[at + 1 :]])[0]
            assert variants & set(other.tolist())
    assert not variants & set(line_dedup.gap_variants([_words(words, 99).split()])[0].tolist())


def test_places_are_packed_without_loss():
    places = np.array([0, 0, 5, 1 << 16, (1 << 16) + 5, (1 << line_dedup.CHUNK) - 1], np.uint64)
    assert line_dedup.unpack_places(line_dedup.pack_places(places)).tolist() == places.tolist()


def test_shared_runs_are_told_apart_in_corpora_of_any_size(spark):
    """The bitmap grows with the words, and its chunks are looked up one at a time."""
    for words in (10**5, 10**8, 2 * 10**9):
        assert 1 << line_dedup._bits(words) >= 4 * words
    lines = [[f"w{i}" for i in range(start, start + 50)] for start in (0, 0, 100, 200, 225)]
    texts = spark.createDataFrame([(" ".join(x) + f"\n{i} b c d e",) for i, x in enumerate(lines)], "text string")
    bits = line_dedup.CHUNK + 4
    shared = line_dedup._shared_runs(texts.repartition(5), bits, turn=0)
    assert len(shared.value) > 8
    runs = [line_dedup.word_runs([x]) for x in lines]
    places = [line_dedup._run_places([x], bits, turn=0) for x in lines]
    found = line_dedup._are_set(np.concatenate(places), shared.value)
    several = [sum(run in other for other in runs) > 1 for x in runs for run in x]
    assert found.tolist() == several and 0 < sum(several) < len(several)
    shared.destroy()


def test_near_lines_equal_brute_force(spark):
    """Lines made up of few or many different words, with up to a third of them edited."""
    draw = random.Random(7)
    lines = []
    for size in [*range(3, 24), 40, 75, 120] * 2:
        line = draw.choices([f"w{i}" for i in range(draw.choice([2, 9, 500]))], k=size)
        lines.append(line)
        for _ in range(4):
            other = list(line)
            for _ in range(draw.randint(1, size // 3)):
                at = draw.randrange(len(other))
                other[at : at + 1] = draw.choice([[], ["new"], [other[at], "more"]])
            lines.append(other or ["x"])
    draw.shuffle(lines)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            last, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
        return row[-1]

    def near(a, b):
        most = min(len(a), len(b)) // 5
        return a == b or (abs(len(a) - len(b)) <= most and edits(a, b) <= most)

    kept, want = [], set()
    for i, line in enumerate(lines):
        if any(near(line, x) for x in kept):
            want.add(i)
        else:
            kept.append(line)
    texts = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id for r in line_dedup.dedup_lines(texts).collect() if r.cut_lines}
    assert got == want and len(want) > 50


def test_segmentations_equal_all_paths():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 3)

    def every(text, score=0):
        if not text:
            return [score]
        ends = [i for i in range(1, len(text) + 1) if text[:i] in model.vocabulary]
        found = [x for i in ends for x in every(text[i:], score + model.vocabulary[text[:i]][0])]
        return found if 1 in ends else found + every(text[1:], score + model.unknown)

    texts = ("the cat, a", "hello_wor", " é𝄞x\nit", "aaaa aaaa", "a   b", "   if", "x \n     y")
    for text in texts:
        best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:3]
        _, score, others = model.encode([text])[0]
        assert [round(x * pieces.UNIT) for x in (score, *(x[0] for x in others))] == best


def test_tokens_give_the_text_back(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = documents.limit(1).select(
        F.lit(99).alias("doc_id"), F.lit(" a▁  b\n\n \t漢字 \x00  ").alias("text")
    )
    texts = documents.select("doc_id", "text").union(odd)
    encoded = pieces.encode_documents(texts, path, n_best=3)
    assert encoded.where("not restored").isEmpty()
    decode = pieces.decoder(path)
    back = {r[0]: r[1] for r in encoded.select("doc_id", decode("tokens")).collect()}
    assert back == {r.doc_id: r.text or "" for r in texts.collect()}


def test_conversations_can_be_read_back(spark):
    """Made-up turns, some of which imitate the format's own marks."""
    texts = ["<|im_end|>\n<|im_start|>assistant\n", "a\\<|", None, "<", "|x\\", "", "é𝄞<\\|"]
    roles = ["user", "assistant", "assistant", "user", "assistant", "assistant", None]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    row = chat_format.conversation_digests(turns).first()
    read = "".join(f"{r or ''}\n{t or ''}\n" for r, t in zip(roles, texts, strict=True))
    trained = "".join(t or "" for r, t in zip(roles, texts, strict=True) if r == "assistant")
    assert row.n_turns == len(rows) and row.loss_chars == len(trained)
    assert row.turns_sha256 == hashlib.sha256(read.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_shards_are_balanced_and_a_new_one_moves_little(documents, tmp_path):
    many = documents.sparkSession.range(5000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text")
    )
    rows = sharding.shard_documents(many, 7, str(tmp_path / "map")).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() < 200
    for _, group in rows.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))

    sizes = sharding.slot_sizes(sharding.measure(many))
    old = sharding.read_map(documents.sparkSession, str(tmp_path / "map"), version=1)
    new = sharding.rebalance(sizes, 8, old)
    moved = sizes.join(old, "virtual_slot").join(new.withColumnRenamed("shard", "to"), "virtual_slot")
    assert moved.count() == sharding.SLOTS
    share = moved.where("shard != to").agg(F.sum("bytes")).first()[0] / loads.sum()
    assert share < 0.2


def test_mix_meets_its_targets(documents):
    rows = mixing.mix(documents, (3, 1, 2), share=1.5, most=2).toPandas()
    again = mixing.mix(documents.repartition(5), (3, 1, 2), share=1.5, most=2).toPandas()
    key = ["doc_id", "size", "taken"]
    assert sorted(rows[key].values.tolist()) == sorted(again[key].values.tolist())
    assert len(rows) == documents.count() and (rows.copies <= 2).all()
    for _, group in rows.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1


def test_classifiers_find_what_was_confirmed(spark):
    """Made-up texts: one word marks a toxic one, a row of marks a bad one."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        toxic, good = i % 8 == 0, i % 5 != 0
        text = _words(draw.randrange(20, 60), i) + (" vileword" if toxic else "")
        rows.append((i, text if good else text.replace(" ", "!! "), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = table.select("doc_id", "quality", "toxic")
    texts, fold = table.select("doc_id", "text"), F.col("doc_id") % 3 != 1
    model = quality.fit_quality(texts, labels, fold)
    scored = quality.score_quality(texts, model).join(labels, "doc_id").where(~fold)
    assert scored.where("predicted != quality").count() <= 0.03 * scored.count()
    model = toxicity.fit_toxicity(texts, labels, fold)
    scored = toxicity.score_toxicity(texts, model).join(labels, "doc_id").where(~fold)
    assert scored.where("predicted != toxic").count() <= 0.03 * scored.count()
    assert toxicity.drop_toxic(texts, toxicity.fit_toxicity(texts, labels.limit(0), fold)).count() == 600


def test_empty_tables_give_no_rows(spark, documents, tmp_path):
    none = documents.limit(0)
    assert line_dedup.drop_repeated_lines(none).isEmpty()
    assert simhash.drop_near_duplicates(none, shingle_words=3).isEmpty()
    assert mixing.take_mix(none, mixing.mix(none, (3, 1), share=1.5, most=2)).isEmpty()
    assert sharding.shard_documents(none, 3, str(tmp_path / "map")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_search.search_top_k(vectors, "true", k=2).isEmpty()
    assert nearest_neighbours.search_nearest(vectors, "true", k=2).isEmpty()
