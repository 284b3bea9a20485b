"""One standard name for every spelling of an organisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 10


def name_key(name: Column) -> Column:
    """What is left of a name without case, white space and punctuation."""
    return F.regexp_replace(F.lower(name), r"[\p{Punct}\p{P}\s\p{Z}]", "")


def _shortened(key: Column) -> Column:
    """A key and all keys with one character less. Two keys at most one edit apart share one of these."""
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1))),
        lambda at: F.concat(F.substring(key, 1, at - 1), F.substring(key, at + 1, F.length(key))),
    )
    return F.array_union(F.array(key), without)


def _matches(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """``same`` and ``near`` for each (``key``, ``fold``) of ``names``: the standard most rows give to an equal key,
    and to one at most one edit away. Aliases of the same fold are left out."""
    short = lambda rows, *columns: rows.select(*columns, F.explode(_shortened(F.col("key"))).alias("short"))
    a = short(names.select("key", "fold").distinct(), "key", "fold")
    b = short(aliases, F.col("key").alias("alias"), F.col("fold").alias("from"), "standard", "n")
    pairs = a.join(b, "short").where((F.col("fold") != F.col("from")) & (F.levenshtein("key", "alias", 1) >= 0))
    votes = (
        pairs.select("key", "fold", "alias", "from", "standard", "n").distinct()
        .groupBy("key", "fold", "standard")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("alias") == F.col("key"), F.col("n"))).alias("equal"))
    )
    best = lambda n: F.min(F.when(n.isNotNull(), F.struct((-n).alias("n"), "standard")))["standard"]
    return votes.groupBy("key", "fold").agg(best(F.col("equal")).alias("same"), best(F.col("n")).alias("near"))


def match_organizations(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``organization``, ``n``, ``known``, ``standard``) for every organisation, and how well names are inferred.

    An organisation is known if a row that names it first has a standard name; the one in most of
    those rows is its standard. For others the standard is inferred, alike for all spellings that
    differ only in case, white space or punctuation: by ``same``, an organisation or standard with such a spelling; by
    ``near``, one that also differs in one letter; or by ``upper``, the most frequent spelling in upper
    case, which is also what is left where the others find nothing.

    Each tenth of the known organisations is withheld in turn. The second table has the ``share`` of
    withheld names that each ``rule`` finds again; the best rule is the one that is used.
    """
    rows = p.select("organizations", "organizations_std").where("organizations IS NOT NULL")
    counts = rows.select(F.explode(F.array_distinct("organizations")).alias("organization")).groupBy("organization").agg(
        F.count(F.lit(1)).alias("n")
    )
    votes = (
        rows.where("organizations_std IS NOT NULL")
        .groupBy(F.col("organizations")[0].alias("organization"), F.col("organizations_std").alias("standard"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    fold = F.pmod(F.xxhash64("organization"), F.lit(FOLDS)).cast("int")
    standards = votes.groupBy("organization").agg(F.min(F.struct(-F.col("votes"), "standard"))["standard"].alias("given"))
    names = (
        counts.join(standards, "organization", "left")
        .withColumn("key", name_key(F.col("organization")))
        .withColumn("fold", F.when(F.col("given").isNotNull(), fold).otherwise(-1))
        .checkpoint()
    )
    by = F.explode(F.array_distinct(F.array(name_key(F.col("organization")), name_key(F.col("standard"))))).alias("key")
    aliases = votes.select(by, fold.alias("fold"), "standard", "votes").groupBy("key", "fold", "standard").agg(F.sum("votes").alias("n"))
    usual = names.groupBy("key").agg(F.upper(F.min(F.struct(-F.col("n"), "organization"))["organization"]).alias("usual"))
    inferred = names.join(_matches(names, aliases), ["key", "fold"], "left").join(usual, "key").checkpoint()
    rules = {
        "same": F.coalesce("same", "usual"),
        "upper": F.col("usual"),
        "near": F.coalesce("same", "near", "usual"),
    }
    found = lambda name: F.avg((F.col("given") == name).cast("int"))
    own_name = F.upper("organization")
    shares = inferred.where("fold >= 0").agg(
        *(found(own_name if rule == "upper" else name).alias(rule) for rule, name in rules.items())
    )
    measured = shares.first().asDict()
    best = max(rules, key=lambda rule: measured[rule] or 0.0)  # the first of equals
    hit_rates = p.sparkSession.createDataFrame(list(measured.items()), "rule string, share double")
    known = F.col("given").isNotNull()
    return (
        inferred.select("organization", "n", known.alias("known"), F.coalesce("given", rules[best]).alias("standard")),
        hit_rates,
    )
