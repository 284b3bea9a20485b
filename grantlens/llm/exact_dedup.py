"""Exact duplicates, with a Bloom filter deciding which rows need a shuffle.

The first pass hashes every text into a counting Bloom filter and keeps the cells hit twice or more
as a bit table. The second pass probes it: a text with any cell hit once has no copy and passes
straight through with its own answer. Only the others, true copies and the filter's few false
alarms, are grouped by the SHA-256 of their text, which decides.

The filter has a fixed largest size, so it can always be broadcast. On inputs beyond that size it
fills up and lets more rows through to the shuffle; the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import join_groups, written
from grantlens.sources.workspace import shared_root

# Cells for each row, and the most cells a filter has: 2^28 bits are 4 million words of 64 bits.
CELLS_PER_ROW = 16
MAX_CELLS = 1 << 28
# Cells that each text hits.
PROBES = 2


def _cells(digest: Column, cells: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(cells)) for probe in range(PROBES)]


def _word(cell: Column) -> Column:
    return F.shiftright(cell, 6)


def _bit(cell: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(F.lit(63)).cast("int")
    )


def repeat_filter(digests: DataFrame, column: str, cells: int) -> DataFrame:
    """Bit table (``word``, ``bits``) of the cells that two or more rows of ``digests`` hit."""
    hits = digests.select(F.explode(F.array(*_cells(F.col(column), cells))).alias("cell"))
    repeated = hits.groupBy("cell").count().where("count > 1")
    return repeated.groupBy(_word(F.col("cell")).alias("word")).agg(
        F.bit_or(_bit(F.col("cell"))).alias("bits")
    )


def _keep_one_of_tied(grouped: DataFrame) -> DataFrame:
    """``grouped`` with one row ``kept`` where several share both the text and the largest id."""
    tied = F.col("kept") & (F.col("_tied") > 1)
    shared_root(grouped.sparkSession)
    # Stored, so that every row has the same number in both uses.
    rows = grouped.where(tied).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    chosen = rows.groupBy("text_sha256").agg(F.min("_row").alias("_row")).withColumn("_chosen", F.lit(True))
    decided = rows.join(chosen, ["text_sha256", "_row"], "left").withColumn("kept", F.col("_chosen").isNotNull())
    return grouped.where(~tied).unionByName(decided.select(grouped.columns))


def label_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` after its columns.

    Texts are equal when identical; a null text counts as empty. Of equal texts exactly one row is
    ``kept``: one with the largest id, where a null id is the smallest. ``keep_id`` names it in every
    row of the group.
    Columns of ``docs`` with these names are replaced. An empty table gives an empty result.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    docs = docs.drop(*added)
    total = docs.count()
    cells = min(MAX_CELLS, 1 << max(10, (total * CELLS_PER_ROW).bit_length()))
    hashed = docs.withColumn(
        "text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    )
    repeats = repeat_filter(hashed, "text_sha256", cells).persist()
    probed = hashed
    for probe, cell in enumerate(_cells(F.col("text_sha256"), cells)):
        side = repeats.select(F.col("word").alias(f"_word{probe}"), F.col("bits").alias(f"_bits{probe}"))
        probed = (
            probed.withColumn(f"_word{probe}", _word(cell))
            .join(F.broadcast(side), f"_word{probe}", "left")
            .withColumn(
                f"_hit{probe}",
                F.coalesce(F.col(f"_bits{probe}").bitwiseAND(_bit(cell)) != 0, F.lit(False)),
            )
        )
    maybe = F.col("_hit0")
    for probe in range(1, PROBES):
        maybe = maybe & F.col(f"_hit{probe}")
    columns = [*docs.columns, "text_sha256"]
    single = probed.where(~maybe).select(
        *columns,
        F.col(id_column).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    suspects = probed.where(maybe).select(*columns)
    same_id = suspects.groupBy("text_sha256", F.col(id_column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    groups = written(
        same_id.groupBy("text_sha256")
        .agg(F.max(F.struct("id", "n")).alias("last"), F.sum("n").alias("group_size"))
        .select("text_sha256", F.col("last.id").alias("keep_id"), "group_size", F.col("last.n").alias("_tied")),
        "copy-groups",
    )
    grouped = join_groups(suspects, groups, "text_sha256", "group_size", id_column, total).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("keep_id"))
    )
    if not groups.where("_tied > 1").isEmpty():
        grouped = _keep_one_of_tied(grouped)
    return single.unionByName(grouped.drop("_tied"))
