"""Joins whose physical strategy is chosen from a checked size.

``bounded_broadcast`` broadcasts a side only after proving it holds at most ``max_rows`` rows;
beyond that the side is returned as it is and the join shuffles both sides (sort-merge, with
adaptive execution free to split skewed partitions). The proof reads at most ``max_rows + 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table (stop words, lexicon, locations) is sent to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None
) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``source`` may name a table ``df`` is derived from by steps that never add rows (a filter,
    a projection, a distinct or a grouping); the bound is then proven on it, which avoids running
    those steps only to count.
    """
    if (df if source is None else source).limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def anti_join_words(tokens: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` equals a word of ``words`` (one ``word`` column)."""
    stop = bounded_broadcast(words.select(F.col("word").alias(column)).distinct(), source=words)
    return tokens.join(stop, column, "left_anti")


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    hot_share: float = 0.001,
    salts: int = 64,
    how: str = "left",
    min_hot_rows: int = 100_000,
) -> DataFrame:
    """Join many rows to a lookup with one row per ``key``, spreading hot keys over many tasks.

    A key held by at least ``hot_share`` of the rows, and by at least ``min_hot_rows`` rows, is
    hot; there are at most ``1 / hot_share`` of them, so their list is broadcast. Rows of a hot key, and those without a
    key, which match nothing, get one of ``salts`` salts from a hash of their ``salt_by`` column (stable when a task runs again), and only the hot keys' lookup
    rows are repeated once per salt; every other row keeps salt 0. The sort-merge join on
    (key, salt) then gives a hot key ``salts`` tasks instead of one. Rows are never dropped.
    """
    total = rows.count()
    threshold = max(min_hot_rows, int(total * hot_share), 1)
    hot = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select(key, F.lit(True).alias("_hot"))
    )
    hot = F.broadcast(hot)
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt",
        F.when(
            F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(salt_by), F.lit(salts))
        ).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_lookup = lookup.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop("_hot")
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")
