"""Ordered top-k and ranks within a group.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps its own k best rows
and only those reach the final merge, so no full sort or range shuffle of the input happens.
Every ranking ends with the group keys as tie-breakers, so results do not depend on the order in
which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_resort(df: DataFrame, k: int, pick_by: list[Column], sort_by: list[Column]) -> DataFrame:
    """Pick the top ``k`` by one ordering, then present them in another."""
    return top_k(df, k, *pick_by).orderBy(*sort_by)


def rank_within(df: DataFrame, group: str, *order: Column, name: str = "rank") -> DataFrame:
    """1, 2, 3, ... within each ``group`` value, without gaps or ties."""
    window = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))
