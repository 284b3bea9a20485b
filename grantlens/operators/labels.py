"""Label summaries: the shape most portfolio analytics share.

filter rows -> explode a label array -> filter labels -> count and sum per label.

Aggregates are partial-then-final (``HashAggregate`` on both sides of the shuffle), so a label that
sits in a large share of all rows, such as the most frequent department, is combined inside each
map task before anything is shuffled: the shuffle carries one row per label per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_labels(df: DataFrame, labels: str, alias: str, *keep: str) -> DataFrame:
    """One row per label occurrence of the array column ``labels``; a null array gives no row."""
    # An inner explode makes the optimiser test the array's size first, which parses the cell again.
    return df.select(*keep, F.explode_outer(labels).alias(alias)).where(F.col(alias).isNotNull())


def label_summary(
    df: DataFrame,
    labels: str,
    alias: str,
    *,
    where: Column | None = None,
    label_filter=None,
    count: str | None = "n",
    total: str | None = None,
    value: str = "funding",
    total_nulls_as_zero: bool = False,
) -> DataFrame:
    """Count label occurrences and sum a value over them, per label.

    ``where`` filters rows before the explode (Catalyst pushes it into the scan), ``label_filter``
    maps the label column to a predicate. Each occurrence counts, so a label listed twice in one
    row counts twice, and a row's whole ``value`` is credited to each of its labels. The sum skips
    nulls and is null when all are null, unless ``total_nulls_as_zero``.
    """
    rows = df if where is None else df.where(where)
    keep = [value] if total else []
    exploded = explode_labels(rows, labels, alias, *keep)
    if label_filter is not None:
        exploded = exploded.where(label_filter(F.col(alias)))
    aggs = []
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    if total:
        summed = F.sum(value)
        if total_nulls_as_zero:
            summed = F.coalesce(summed, F.lit(0).cast("bigint"))
        aggs.append(summed.alias(total))
    return exploded.groupBy(alias).agg(*aggs)
