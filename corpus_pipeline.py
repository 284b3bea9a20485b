"""A training corpus from the documents table, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet and
reads it again as the next stage's input. All but the last return the columns of documents.

A null text counts as empty, and the quality rules remove it. Null ids, languages and sources
are kept. Of rows with the same text one is left, also if they share their id or have none. An empty table gives an empty result in every stage. Further columns of the documents may
have any names; their values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from grantlens.llm.queries import SEQUENCE_LENGTH, documents, source_targets, tokenizer_path
from grantlens.llm.shared import words, written


# Columns that the stages work on.
WORKED_ON = ("doc_id", "source", "text")


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all other columns in one, so that no operator's column replaces them."""
    others = [F.col(c) for c in docs.columns if c not in WORKED_ON] or [F.lit(0).alias("none")]
    return docs.select(*WORKED_ON, F.struct(*others).alias("_others"))


def _put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``_set_aside`` made."""
    return rows.select(*(c if c in WORKED_ON else F.col("_others")[c].alias(c) for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number of its own for each row, in the order of the ids, null ids last."""
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("row", F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return written(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of the standard policy."""
    ledger = quality_rules.build_ledger(_set_aside(docs))
    return _put_back(ledger.where(quality_rules.passes(quality_rules.STANDARD)), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows with the same text, one with the largest id."""
    return _put_back(exact_dedup.label_copies(_set_aside(docs)).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, one row with the smallest id."""
    rows = _numbered(_set_aside(docs))
    labelled = near_dedup.label_near_copies(rows, shingle=3, max_bits=2, id_column="row")
    dropped = labelled.where("row <> component_id").select("row")
    return _put_back(rows.join(dropped, "row", "left_anti"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that every source reaches its share of the words."""
    sized = _set_aside(docs).withColumn("size", F.size(words(F.col("text"))).cast("long"))
    targets = written(source_targets(sized.select("source", "size")), "source-targets")
    mixed = mixing.mix(sized, {"source": targets}).where("copies > 0")
    repeated = mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return _put_back(repeated, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece and its place in the packed sequences."""
    pieces = packing.token_pieces(docs, tokenizer_path(), SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; the packed sequences' pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
