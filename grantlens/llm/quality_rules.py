"""Quality rules as a ledger of failure bits.

``build_ledger`` reads each text once, measures it and evaluates every rule once; a rule that fails
sets its bit in ``failed_rules``. What to do about the failures is a ``Policy``: a versioned set of
rules, applied to the stored bits without touching the texts again. ``ablation`` counts from the
same bits how many documents each rule of a policy removes, and how many it alone removes.

A null text counts as empty. Texts, ids and repeated rows may be anything; each row is judged on
its own. An empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import SPACES, let, words

# Words in a window; a window found again in the same text marks its words as repeated.
WINDOW = 5

# Name and condition of failure of each rule, over the measurements. The position is the bit.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols_for_words", "100 * n_symbols > 25 * n_words"),
    ("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines"),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that remove a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def _repeated_words(word_list: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the list."""

    def covered(windows: Column) -> Column:
        """Sort the windows, keep the positions of those equal to a neighbour, add up their reach."""
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            pairs,
            lambda p: F.filter(
                p,
                lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]),
            ),
        )
        positions = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            positions,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, at: F.struct(
                (at + WINDOW).alias("end"),
                (acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"),
            ),
            lambda acc: acc["n"].cast("long"),
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))),
        )
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(
                F.lit(0).cast("long")
            ),
        )

    return F.when(
        F.size(word_list) > WINDOW, let(F.transform(word_list, lambda w: F.xxhash64(w)), count)
    ).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` (all long) after its own, which they replace.

    ``n_words`` and ``word_chars``: words and the code points in them. ``n_symbols``: characters
    that markup and decoration leave behind. ``n_lines``: lines with a word; ``n_dup_lines``: those
    equal to an earlier one. ``n_repeat_words``: words in windows of five found twice or more.
    """

    def measures(parts: Column) -> Column:
        word_list, lines = parts["words"], parts["lines"]
        joined = F.array_join(word_list, "")
        return F.struct(
            F.size(word_list).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(word_list).alias("n_repeat_words"),
        )

    lines = F.filter(
        F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
        lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0,
    )
    parts = F.struct(words(F.col(text)).alias("words"), lines.alias("lines"))
    found = docs.withColumn("_measures", let(parts, measures))
    return found.withColumns({m: F.col(f"_measures.{m}") for m in MEASURES}).drop("_measures")


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failed_rules``, one bit for each failed rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, (_, fails) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed_rules", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """One row per policy and rule in it: ``removed`` documents that fail the rule, and
    ``only_by_rule``, those the policy would keep without it.

    Documents are first counted by their bits, so the rest works on one row per combination.
    """
    spark = ledger.sparkSession
    combinations = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    names = [name for name, _ in RULES]
    rules = spark.createDataFrame(
        [(p.version, p.mask, rule, 1 << names.index(rule)) for p in policies for rule in p.rules],
        "policy string, mask long, rule string, bit long",
    )
    failed = F.col("failed_rules").bitwiseAND(F.col("mask"))
    return (
        combinations.join(F.broadcast(rules), F.col("failed_rules").bitwiseAND(F.col("bit")) != 0, "right")
        .groupBy("policy", "rule")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("removed"),
            F.coalesce(F.sum(F.when(failed == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_by_rule"),
        )
    )
