"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the times it should be taken, as close to one as the token targets
allow: the rates minimise relative entropy subject to each target. The minimiser has the form
``exp(sum of multipliers)``, one multiplier for each level of each balanced column (its source,
say), and the multipliers maximise a concave dual. Newton steps solve it over one row per
combination of levels; documents are read once, before. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.shared import running_total, shuffle_partitions, written

# Most times a document may be taken.
MAX_RATE = 3.0
# Relative miss of a target at which the multipliers are taken as solved, and most Newton rounds.
TOLERANCE = 1e-6
MAX_ROUNDS = 50
# Size classes for each doubling of a document's size.
CLASSES_PER_DOUBLING = 32


def _key(column: Column) -> Column:
    """A non-null text for any value, null included, so that joins match nulls too."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def share_targets(
    sources: DataFrame, size: str = "size", weight: str = "weight", max_rate: float = MAX_RATE
) -> DataFrame:
    """Add ``target``: all of ``size`` shared by ``weight``, with no source above ``max_rate`` times
    its own size. What a capped source can't take is shared by weight among the others.

    ``sources`` has one row per source. Sources reach their cap in the order of cap per weight. Taking
    them as capped one by one raises what the others get for each unit of weight until the first
    one that stays below its cap, so the largest such level is the one that all others share.
    """
    cap = F.col(size) * F.lit(max_rate)
    order = Window.orderBy(cap / F.col(weight), _key(F.col(sources.columns[0])))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        0, Window.unboundedFollowing
    )
    total = Window.partitionBy(F.lit(0))
    level = (F.sum(size).over(total) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum(
        weight
    ).over(later)
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(cap, F.max("_level").over(total) * F.col(weight)))
        .drop("_level")
    )


def solve_rates(
    cells: DataFrame, targets: dict[str, DataFrame], max_rate: float = MAX_RATE
) -> DataFrame:
    """Add ``rate`` to ``cells``, which holds the balanced columns (keys from ``_key``) and ``size``.

    ``targets[column]`` has one row per level: the column and its ``target`` size. All multipliers
    start at zero. Levels of one column share no documents, so the dual's Hessian within a column is
    diagonal, and a Newton step for all its levels is one aggregate and one join. Documents at
    ``max_rate`` can't grow but can shrink, so they count for the curvature only on the way down. Columns take turns until every target
    is met within ``TOLERANCE``. Targets that contradict each other or the cap are met as nearly
    as ``MAX_ROUNDS`` rounds come. A level whose documents are all empty keeps them as they are.
    """
    rate = F.least(F.exp("_tilt"), F.lit(max_rate))
    cells = cells.withColumn("_tilt", F.lit(0.0))
    for _ in range(MAX_ROUNDS):
        gap = 0.0
        for column, wanted in targets.items():
            taken = cells.groupBy(column).agg(
                F.sum(F.col("size") * rate).alias("_taken"),
                F.sum(F.when(F.exp("_tilt") < max_rate, F.col("size") * rate)).alias("_growing"),
            )
            missing = F.col("target") - F.col("_taken")
            newton = F.try_divide(missing, F.when(missing > 0, F.col("_growing")).otherwise(F.col("_taken")))
            steps = written(
                wanted.select(column, "target")
                .join(taken, column)
                .withColumn("_step", F.when(newton.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), newton)))),
                "newton-steps",
            )
            missed = steps.where("_taken > 0").agg(
                F.max(F.abs(F.col("target") - F.col("_taken")) / F.greatest("target", F.lit(1.0)))
            ).first()[0]
            gap = max(gap, missed or 0.0)
            cells = (
                cells.join(steps.select(column, "_step"), column, "left")
                .withColumn("_tilt", F.col("_tilt") + F.coalesce("_step", F.lit(0.0)))
                .drop("_step")
            )
        cells = written(cells, "tilts")
        if gap <= TOLERANCE:
            break
    return cells.withColumn("rate", rate).drop("_tilt")


def _copies_by_class(classes: DataFrame, max_rate: float) -> DataFrame:
    """Whole copies for each size class of a cell, largest sizes first.

    What rounding took too much or too little so far is corrected in the next, smaller class, so
    a cell ends within about one small document of its target. A class has at most the rate
    rounded down or up for each document.
    """
    least = F.floor(F.col("rate") + 1e-9) * F.col("n")
    most = F.least(F.ceil(F.col("rate") - 1e-9), F.lit(math.floor(max_rate))) * F.col("n")
    listed = (
        classes.where("size > 0")
        .groupBy("_cell")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.col("_class")).alias("c"), "n", "size", (F.col("rate") * F.col("size")).alias("due"),
                        least.cast("double").alias("least"), most.cast("double").alias("most"),
                    )
                )
            ).alias("classes")
        )
    )
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<c:int,k:bigint>>").alias("out"))

    def step(state: Column, c: Column) -> Column:
        owed, mean = state["owed"] + c["due"], c["size"] / c["n"]
        copies = F.greatest(c["least"], F.least(c["most"], F.round(owed / mean)))
        return F.struct(
            (owed - copies * mean).alias("owed"),
            F.concat(state["out"], F.array(F.struct(c["c"].alias("c"), copies.cast("long").alias("k")))).alias("out"),
        )

    return listed.select(
        "_cell", F.explode(F.aggregate("classes", start, step, lambda s: s["out"])).alias("o")
    ).select("_cell", (-F.col("o.c")).alias("_class"), F.col("o.k").alias("_copies"))


def mix(
    docs: DataFrame,
    targets: dict[str, DataFrame],
    size: str = "size",
    id_column: str = "doc_id",
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """``docs`` with ``rate`` and ``copies`` after its columns; every row stays, also with 0 copies.

    ``targets`` maps a column of ``docs`` to a table of its levels (the column itself) and the
    ``target`` total of ``size`` each should have in the mix. Null is a level like any other; a
    level without a target keeps its documents as they are. Documents of size 0 or null are taken
    once. Copies are spread evenly over documents of similar size, in the order of a hash of the
    id, so reruns agree. An empty table gives an empty result.
    """
    keys = {column: f"_key{k}" for k, column in enumerate(targets)}
    amount = F.coalesce(F.col(size), F.lit(0))
    rows = docs.drop("rate", "copies").withColumns(
        {key: _key(F.col(column)) for column, key in keys.items()}
        | {
            "_class": F.when(amount > 0, F.floor(F.log2(amount) * CLASSES_PER_DOUBLING)).otherwise(-1).cast("int"),
            "_part": F.pmod(F.xxhash64(id_column), F.lit(shuffle_partitions(docs.sparkSession))),
        }
    ).withColumn("_cell", F.to_json(F.array(*keys.values())))
    classes = written(
        rows.groupBy(*keys.values(), "_cell", "_class").agg(
            F.sum(amount).cast("double").alias("size"), F.count(F.lit(1)).alias("n")
        ),
        "size-classes",
    )
    solved = solve_rates(
        classes.groupBy(*keys.values(), "_cell").agg(F.sum("size").alias("size")),
        {
            keys[column]: wanted.select(_key(F.col(column)).alias(keys[column]), "target")
            for column, wanted in targets.items()
        },
        max_rate,
    ).select("_cell", "rate")
    rated = classes.join(solved, "_cell")
    plan = written(
        rated.join(_copies_by_class(rated, max_rate), ["_cell", "_class"], "left").select(
            "_cell", "_class", "n", "rate", "_copies"
        ),
        "copies",
    )
    ranked = running_total(
        rows, ["_cell", "_class", "_part"], [F.xxhash64(id_column), id_column], F.lit(1), "_rank", ["_cell", "_class"]
    )
    upto = lambda rank: F.floor(rank * F.col("_copies") / F.col("n"))
    return (
        ranked.join(F.broadcast(plan) if plan.count() <= 1_000_000 else plan, ["_cell", "_class"])
        .withColumn(
            "copies",
            F.coalesce(upto(F.col("_rank") + 1) - upto(F.col("_rank")), F.lit(1)).cast("long"),
        )
        .select(*docs.drop("rate", "copies").columns, "rate", "copies")
    )
