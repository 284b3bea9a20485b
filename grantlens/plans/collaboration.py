"""People and organisations that appear together in project rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.lists import is_level, parse_labels
from grantlens.operators.joins import BROADCAST_MAX_ROWS
from grantlens.sources.workspace import shared_root


def _team(labels: Column) -> Column:
    """The distinct labels of a row in a fixed order; null when it has none."""
    return F.array_sort(F.array_distinct(labels))


def _pairs(teams: DataFrame, *keep: str) -> DataFrame:
    """member and other: every ordered pair of different members of each team."""
    members = teams.where(F.size("team") > 1).select("team", F.explode("team").alias("member"), *keep)
    return members.select("member", F.explode("team").alias("other"), *keep).where("member <> other")


def researcher_profiles(p: DataFrame) -> DataFrame:
    """Rows, funding, active years, main field group and number of co-workers of every researcher.

    The main group is the one in most of the researcher's rows, ties to the first by code point.
    """
    rows = p.select(
        _team(parse_labels("researchers")).alias("team"), "funding", "start_year", "end_year",
        F.array_distinct(F.filter("fields", lambda label: is_level(label, 4))).alias("groups"),
    ).where(F.col("team").isNotNull())
    named = rows.withColumn("researcher", F.explode("team"))
    totals = named.groupBy("researcher").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("funding").alias("funding"),
        F.min("start_year").alias("first_year"),
        F.max("end_year").alias("last_year"),
    )
    main = (
        named.select("researcher", F.explode("groups").alias("main_field"))
        .groupBy("researcher", "main_field")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("researcher")
        .agg(F.min(F.struct(-F.col("rows"), "main_field"))["main_field"].alias("main_field"))
    )
    # Copied rows name the same people, so each team is paired up once.
    coworkers = (
        _pairs(rows.select("team").distinct())
        .distinct()
        .groupBy(F.col("member").alias("researcher"))
        .agg(F.count(F.lit(1)).alias("coworkers"))
    )
    return (
        totals.join(main, "researcher", "left")
        .join(coworkers, "researcher", "left")
        .withColumn("coworkers", F.coalesce("coworkers", F.lit(0).cast("bigint")))
    )


def organization_influence(
    p: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, steps: int = 8
) -> DataFrame:
    """organization, partners and score: weighted PageRank over the organisations that share rows.

    A link weighs the number of rows that name both organisations. Scores are refined until one
    more step changes them by less than ``tolerance`` in all; ``steps`` are taken between two saved
    states. Organisations without a partner share their score out evenly, which has a closed
    form, so only linked ones take part in the steps. Links count both ways, so each step may go
    further than plain PageRank would (Chebyshev iteration), which halves their number or better.
    """
    shared_root(p.sparkSession)
    teams = (
        p.select(_team(F.col("organizations")).alias("team"))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    links = _pairs(teams, "n").groupBy("member", "other").agg(F.sum("n").alias("weight")).checkpoint()
    linked = links.groupBy("member").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("total"))
    nodes = (
        teams.select(F.explode("team").alias("member")).distinct().join(linked, "member", "left").checkpoint()
    )
    size = nodes.agg(F.count(F.lit(1)).alias("all"), F.count("total").alias("linked"), F.sum("total").alias("total")).first()
    alone = size["all"] - size["linked"]
    floor = (1 - damping) / (size["all"] - damping * alone) if size["all"] else 0.0

    small = F.broadcast if size["linked"] <= BROADCAST_MAX_ROWS else lambda df: df
    totals = nodes.where("total is not null").select("member", "total")
    shares = links.join(small(totals), "member").select(
        "member", "other", (F.col("weight") / F.col("total")).alias("share")
    )
    # A link of no weight to itself brings every organisation its own scores along.
    own = totals.select("member", F.col("member").alias("other"), F.lit(0.0).alias("share"))
    shares = shares.unionByName(own).checkpoint()

    def step(scores: DataFrame, reach: float) -> DataFrame:
        of_itself = lambda name: F.max(F.when(F.col("member") == F.col("other"), F.col(name)))
        plain = floor + damping * F.sum(F.col("score") * F.col("share"))
        before = of_itself("before")
        return (
            shares.join(small(scores), "member")
            .groupBy("other")
            .agg((before + reach * (plain - before)).alias("next"), of_itself("score").alias("before"))
            .select(F.col("other").alias("member"), F.col("next").alias("score"), "before")
        )

    # Without damping the scores would be in proportion to the links' weight: a close start.
    start = F.col("total") / F.lit(size["total"]) * (1 - alone * floor)
    scores = totals.select("member", start.alias("score"), start.alias("before"))
    change, reach = 1.0 if size["linked"] else 0.0, 1.0
    while change > tolerance:
        for _ in range(steps):
            scores = step(scores, reach)
            reach = 1 / (1 - damping**2 * (reach / 4 if reach > 1 else 1 / 2))
        scores = scores.checkpoint()
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
    return nodes.join(scores.drop("before"), "member", "left").select(
        F.col("member").alias("organization"),
        F.coalesce("partners", F.lit(0).cast("bigint")).alias("partners"),
        F.coalesce("score", F.lit(floor)).alias("score"),
    )


def collaboration_distance(p: DataFrame, start: str | None = None) -> DataFrame:
    """researcher, distance, via: the fewest steps from co-worker to co-worker that lead from ``start``.

    ``start`` is by default the researcher named in the most rows, ties to the first by code point.
    ``via`` is the last person before them on a shortest chain, the first by code point of several.
    Researchers that no chain reaches have neither. Each step goes from the people last reached to
    their rows, and from these to everyone they name, so co-workers are never paired up.
    """
    shared_root(p.sparkSession)
    teams = p.select(_team(parse_labels("researchers")).alias("team")).where(F.col("team").isNotNull())
    if start is None:
        named = teams.select(F.explode("team").alias("researcher")).groupBy("researcher").agg(F.count(F.lit(1)).alias("n"))
        first = named.agg(F.min(F.struct(-F.col("n"), "researcher"))["researcher"]).first()
        start = first[0] or ""
    numbered = teams.distinct().select(F.monotonically_increasing_id().alias("row"), F.col("team"))
    members = numbered.select("row", F.explode("team").alias("researcher")).checkpoint()
    schema = "researcher string, distance int, via string"
    before = p.sparkSession.createDataFrame([], schema)
    reached = members.where(F.col("researcher") == start).select(
        "researcher", F.lit(0).alias("distance"), F.lit(None).cast("string").alias("via")
    ).distinct().checkpoint()
    found, distance = [reached], 0
    while not reached.isEmpty():
        distance += 1
        rows = members.join(reached.select("researcher"), "researcher").groupBy("row").agg(F.min("researcher").alias("via"))
        # Whoever shares a row with the last step was reached then, one step before, or is new.
        known = reached.unionByName(before).select("researcher")
        further = members.join(rows, "row").join(known, "researcher", "left_anti").groupBy("researcher").agg(F.min("via").alias("via"))
        before, reached = reached, further.select("researcher", F.lit(distance).alias("distance"), "via").checkpoint()
        found.append(reached)
    everyone = members.select("researcher").distinct()
    return everyone.join(reduce(DataFrame.unionByName, found), "researcher", "left")


# ---------------------------------------------------------------------------------------------
# DuckDB statement over the raw export.


def _labels_sql(column: str) -> str:
    return (
        f"list_distinct(list_filter(list_transform(string_split({column}, ';'), "
        "lambda x: trim(x, ' ')), lambda x: x <> ''))"
    )


RESEARCHER_PROFILES_SQL = f"""
WITH named AS (SELECT row_id, unnest({_labels_sql('researchers')}) AS researcher, funding, start_year,
                      end_year, fields FROM projects),
totals AS (SELECT researcher, count(*) AS n, CAST(sum(funding) AS BIGINT) AS funding,
                  min(start_year) AS first_year, max(end_year) AS last_year
           FROM named GROUP BY researcher),
groups AS (SELECT researcher, field, count(*) AS n
           FROM (SELECT researcher, unnest({_labels_sql('fields')}) AS field FROM named)
           WHERE regexp_matches(field, '^[0-9]{{4}} ') GROUP BY ALL),
main AS (SELECT researcher, field FROM groups
         QUALIFY row_number() OVER (PARTITION BY researcher ORDER BY n DESC, field) = 1),
pairs AS (SELECT a.researcher, count(DISTINCT b.researcher) AS coworkers
          FROM named a JOIN named b ON a.row_id = b.row_id AND a.researcher <> b.researcher GROUP BY ALL)
SELECT researcher, n, funding, first_year, last_year, main.field AS main_field,
       coalesce(coworkers, 0) AS coworkers
FROM totals LEFT JOIN main USING (researcher) LEFT JOIN pairs USING (researcher)
"""
