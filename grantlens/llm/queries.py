"""The operators applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.llm import (
    divergence,
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    repeated_text,
    secrets,
    set_join,
    toxicity,
)
from grantlens.llm.shared import words, written

# Tokens in a packed sequence.
SEQUENCE_LENGTH = 1024


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the standard policy for every document."""
    ledger = quality_rules.build_ledger(documents(spark, folder).select("doc_id", "text"))
    base_failed = ~quality_rules.passes(quality_rules.BASE)
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes(quality_rules.STANDARD)).alias("kept"),
        "failed_rules",
    )


def source_targets(docs: DataFrame) -> DataFrame:
    """Target words of each source: weights 1, 2, 3, repeating in the order of the names, null last."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return mixing.share_targets(sources.withColumn("weight", 1 + (place - 1) % 3))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document so that sources reach their targets."""
    size = F.size(words(F.col("text"))).cast("long")
    sized = written(documents(spark, folder).select("doc_id", "source", size.alias("size")), "sizes")
    targets = written(source_targets(sized), "source-targets")
    facts = F.broadcast(targets) if targets.count() <= 1_000_000 else targets
    mixed = mixing.mix(sized, {"source": targets})
    return mixed.alias("m").join(facts.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source"))).select(
        "m.doc_id",
        "m.size",
        F.col("t.size").alias("source_size"),
        "t.target",
        (F.col("m.copies") * F.col("m.size")).alias("taken"),
        "m.copies",
    )


def label_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group, size of the group and whether it stays, for every document."""
    labelled = exact_dedup.label_copies(documents(spark, folder).select("doc_id", "text"))
    return labelled.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the common kinds, a digest of their spans, all spans."""
    found = secrets.scan(documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")
    common = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*common))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in common),
        F.sha2(secrets.as_text(base).cast("binary"), 256).alias("base_sha256"),
        secrets.as_text(F.col("secrets")).alias("spans"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_path(), SEQUENCE_LENGTH)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(slim, SEQUENCE_LENGTH).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    grouped = near_dedup.label_near_copies(documents(spark, folder), shingle=3, max_bits=2)
    return grouped.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document as repeats of earlier text, and a digest of the rest."""
    cleaned = repeated_text.remove_repeats(documents(spark, folder))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per licence notice in the documents."""
    found = licenses.scan(documents(spark, folder))
    return found.select("doc_id", F.inline("notices"))


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and its chance of being acceptable.

    Ratings: 0 for poor text, 1 for good text with toxic language, 2 for good text.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", grade.alias("grade"))
    model = quality_model.train(docs.join(ratings, "doc_id"))
    tail = F.col("tails")[0]
    return quality_model.score(docs, model).select(
        "doc_id", "expected_grade", tail.alias("acceptable"), (tail >= 0.5).alias("kept")
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the third of the ids that is held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = lambda column: F.crc32(column.cast("string")) % 3 == 1
    labels = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(toxicity.SAMPLE)
    )
    costs = toxicity.character_model(docs)
    lexicon, rate = toxicity.learn_lexicon(docs.join(F.broadcast(labels), "doc_id"), costs)
    return toxicity.score(docs, lexicon, rate, costs).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "words",
    )


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of every language differ in their words, and what each uses most."""
    return divergence.audit(documents(spark, folder))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return set_join.label_similar(documents(spark, folder), width=4, percent=85)
