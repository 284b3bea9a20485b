"""Expressions and table steps that several operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.sources.workspace import run_folder

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Maximal runs of characters other than ``SPACES``, in order; a null text has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(
        F.array().cast("array<string>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps read the files, so a lost executor costs a read, not the work before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str, total: int
) -> DataFrame:
    """Left join of ``rows`` to the one row that ``groups`` holds for each non-null ``key``.

    ``size`` is the column of ``groups`` with the number of its rows, of ``total`` in all. Groups
    with at least a thousandth of the rows number at most a thousand, so they are broadcast; their
    rows then go through the shuffle join of the other groups under a spread key that matches
    nothing. No task receives a large group, whatever its share.
    """
    facts = [c for c in groups.columns if c != key]
    least = max(total // 1000, 1000)
    hot = groups.where(F.col(size) >= least).select(
        key, F.struct(*facts).alias("_hot")
    )
    # Zero, but not as a literal: the optimiser would then leave it out of the join's keys.
    zero = F.pmod(F.hash(key), F.lit(1))
    cold = groups.where(F.col(size) < least).select(
        key, zero.alias("_spread"), F.struct(*facts).alias("_cold")
    )
    spread = F.when(
        F.col("_hot").isNotNull() | F.col(key).isNull(), 1 + F.pmod(F.hash(spread_by), F.lit(1 << 20))
    ).otherwise(0)
    joined = (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_spread", spread)
        .join(cold, [key, "_spread"], "left")
    )
    return joined.select(
        *rows.columns, *(F.coalesce(f"_hot.{c}", f"_cold.{c}").alias(c) for c in facts)
    )


def running_total(
    rows: DataFrame, cells: list[str], order: list[str], value: Column, name: str, within: list[str]
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one that share ``within``.

    ``cells`` (a superset of ``within``) splits the rows into pieces small enough for one task
    each. Rows are ordered by ``cells``, then by ``order``. A window runs inside each piece; the
    totals of the pieces before it come from one row per piece.
    """
    from pyspark.sql import Window

    totals = rows.groupBy(*cells).agg(F.sum(value).alias("_total"))
    later = [c for c in cells if c not in within]
    before = Window.partitionBy(*within).orderBy(*later).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = totals.select(
        *cells, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*cells).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, cells)
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside")
    )


def found_in(text: str, term: re.Pattern, gap: re.Pattern, most: int = 1 << 20) -> Iterator[list[str]]:
    """All matches of ``term`` in ``text``, as lists, so that a very long text never makes one long list.

    ``gap`` matches a character that no ``term`` holds; the text is taken in slices of about
    ``most`` characters that end there.
    """
    start = 0
    while start < len(text):
        cut = gap.search(text, start + most)
        end = cut.start() if cut else len(text)
        yield term.findall(text, start, end)
        start = end
