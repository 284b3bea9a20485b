"""Mixing, packing and the pipeline: targets, exact round trips and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from grantlens.llm import mixing, packing, queries


def test_targets_stop_at_three_times_the_source(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), (None, 890, 3)], "source string, size long, weight int")
    rows = {r.source: r.target for r in mixing.share_targets(sources).collect()}
    assert rows["a"] == 30 and rows["b"] == 300 and abs(rows[None] - 670) < 1e-6


def test_mix_meets_targets_of_two_columns(spark):
    rows = [(k, "ab"[k % 2], "xyz"[k % 3], 5 + k % 40) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")
    total = sum(r[3] for r in rows)
    by_source = spark.createDataFrame([("a", 0.3 * total), ("b", 0.7 * total)], "source string, target double")
    by_lang = spark.createDataFrame([("x", 0.5 * total), ("y", 0.3 * total), ("z", 0.2 * total)], "lang string, target double")
    mixed = mixing.mix(docs, {"source": by_source, "lang": by_lang})
    for column, targets in (("source", by_source), ("lang", by_lang)):
        taken = mixed.groupBy(column).agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
        for r in taken.join(targets, column).collect():
            assert abs(r.taken / r.target - 1) < 0.01
    assert mixed.count() == 3000 and mixed.agg(F.max("copies")).first()[0] <= 3


def test_rates_are_those_of_the_balanced_solution(spark):
    """Against alternate scaling of the rates, which has the same solution; some targets lie close to the largest rate."""
    sizes = np.array([[10.0, 40.0, 25.0], [30.0, 5.0, 60.0]])
    rates = np.ones_like(sizes)
    by_row = (sizes * [[2.0], [0.5]]).sum(1)
    wanted = np.array([0.2, 0.3, 0.5]) * by_row.sum()
    for _ in range(2000):
        rates *= (by_row / (rates * sizes).sum(1))[:, None]
        rates *= wanted / (rates * sizes).sum(0)
    cells = [(str(a), str(b), float(sizes[a, b])) for a in range(2) for b in range(3)]
    targets = {
        "a": spark.createDataFrame([(str(k), float(t)) for k, t in enumerate(by_row)], "a string, target double"),
        "b": spark.createDataFrame([(str(k), float(t)) for k, t in enumerate(wanted)], "b string, target double"),
    }
    found = mixing.solve_rates(spark.createDataFrame(cells, "a string, b string, size double"), targets, max_rate=100.0)
    assert all(abs(r.rate / rates[int(r.a), int(r.b)] - 1) < 1e-4 for r in found.collect())

    one = spark.createDataFrame([(c, 100.0) for c in "uvwxyz"], "a string, size double")
    factors = {"u": 2.99, "v": 3.0, "w": 0.001, "x": 1.0, "y": 2.72, "z": 0.0}
    single = {"a": spark.createDataFrame([(c, 100 * f) for c, f in factors.items()], "a string, target double")}
    solved = {r.a: r.rate for r in mixing.solve_rates(one, single).collect()}
    assert all(abs(solved[c] - f) < 1e-5 for c, f in factors.items())


def test_source_of_empty_documents_is_mixed(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (3, "b", 7), (4, None, 9)], "doc_id long, source string, size long")
    mixed = mixing.mix(docs, {"source": queries.source_targets(docs)}).collect()
    assert {r.doc_id: r.copies for r in mixed if r.source == "a"} == {1: 1, 2: 1}
    assert len(mixed) == 4


def test_patterns_hold_every_piece():
    histogram = {7: 5, 4: 9, 3: 11, 1: 2, 10: 3}
    packed = packing.packing_patterns(histogram, 10)
    counts = {}
    for count, lengths in packed:
        assert sum(lengths) <= 10
        for length in lengths:
            counts[length] = counts.get(length, 0) + count
    assert counts == histogram


def test_packing_round_trip(spark):
    texts = [None, "", "a b c " * 300, "Hello <|endoftext|> été 123", " " * 3000, "x" * 5000] + ["same text"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    rows = packing.pack(packing.token_pieces(docs, queries.tokenizer_path(), 64), 64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_pipeline_on_odd_and_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = queries.documents(spark, folder)
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0, name


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["size", "copies", "rate", "kept", "keep_id", "group_size", "n_words", "failed_rules", "fingerprint", "count", "key"]
    words = "one two three four five six seven eight nine ten eleven".split()
    rows = [(k, "ab"[k % 2], " ".join(words[k % 7 :] + words[: k % 7]) + f" w{k % 9}", *["mine"] * len(names)) for k in range(40)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "source string", "text string", *(f"{n} string" for n in names)]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns, name
        assert left.count() > 0 and left.distinct().exceptAll(docs).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 40


def test_repeated_rows_and_nulls_pass_every_stage(spark):
    text = "a text of more than ten words that no rule has a reason to remove"
    rows = [(1, "a", text), (1, "a", text), (None, None, text + " x"), (2, None, None), (3, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("lang", F.lit(None).cast("string"))
    left = {name: stage(spark, docs, "").count() for name, stage in corpus_pipeline.STAGES}
    assert left["quality rules"] == 3 and left["packing"] == 5
    assert left["exact dedup"] == 3
    unique = corpus_pipeline.drop_exact_copies(spark, docs, "").select("doc_id", "source", "text")
    assert set(map(tuple, unique.collect())) == {(1, "a", text), (None, None, text + " x"), (3, "b", "")}


def test_one_row_of_each_text_is_left(spark):
    """Null ids, repeated rows and one id for two texts lose no text and leave no copy."""
    text = "a text of more than ten words that no rule has a reason to remove"
    other = "quite another line about rivers, boats, old bridges and seven people who walk home late"
    rows = [(1, text), (1, text), (None, other), (None, other), (1, "x"), (2, "y"), (None, "y"), (None, None), (3, "")]
    docs = spark.createDataFrame([(k, "a", t) for k, t in rows], "doc_id long, source string, text string")
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    wanted = {(1, text), (None, other), (1, "x"), (2, "y"), (3, "")}
    assert left.count() == 5 and {(r.doc_id, r.text) for r in left.collect()} == wanted
    near = corpus_pipeline.drop_near_copies(spark, docs.where(F.length("text") > 1), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in near) == [(0, other), (1, text)]


def test_long_white_space_is_encoded(spark):
    """Runs of white space that the fast encoder refuses get the tokenizer's own ids."""
    text = "two" + " " * 2_000_000 + "words\n"
    docs = spark.createDataFrame([(1, text), (2, "two words")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, queries.tokenizer_path(), 1 << 30).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    for piece in pieces:
        expected = tokenizer.encode(text if piece.doc_id == 1 else "two words", add_special_tokens=False).ids
        assert np.frombuffer(piece.ids, dtype="<u4").tolist() == [*expected, 0]
