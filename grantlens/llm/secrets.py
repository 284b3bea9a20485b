"""Secret scan: regular expressions run only on texts whose trigrams allow a match.

From each rule's pattern follows a Boolean query over trigrams that every match must contain
(``trigram_query``). The index covers the trigrams these queries name: each text's posting is one
bit per trigram, kept with the row, so intersecting postings is a bitwise test and needs no
shuffle of texts. The pattern then verifies the candidates. A rule whose pattern has no mandatory
trigram scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import let


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` of a match must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# In the order in which spans with equal starts are listed.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# A clause lists alternatives, each a set of trigrams; a text needs all trigrams of one of them.
Clause = list[frozenset[str]]
# Most literal strings followed at once; beyond it the part is treated as unknown text.
MAX_LITERALS = 64


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that hold for every text in which ``pattern`` matches, over lower-cased trigrams."""
    clauses: list[Clause] = []

    def close(literals: set[str]) -> set[str]:
        """End the literal strings that were followed so far; they must occur in the text."""
        if all(len(s) >= 3 for s in literals):
            clauses.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(literals)])
        return {""}

    def follow(items, literals: set[str]) -> set[str]:
        for kind, value in items:
            if kind is op.LITERAL:
                literals = {s + chr(value).lower() for s in literals}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) * len(literals) <= MAX_LITERALS:
                literals = {s + chr(c).lower() for s in literals for _, c in value}
            elif kind is op.SUBPATTERN:
                literals = follow(value[3], literals)
            elif kind is op.BRANCH and all(k is op.LITERAL or is_optional(k, v) for b in value[1] for k, v in b):
                literals = set().union(*(follow(branch, literals) for branch in value[1]))
            elif is_optional(kind, value):
                literals = literals | follow(value[2], literals)
            else:
                literals = close(literals)
        return literals

    def is_optional(kind, value) -> bool:
        return kind is op.MAX_REPEAT and value[:2] == (0, 1) and all(k is op.LITERAL for k, _ in value[2])

    close(follow(_parser.parse(pattern), {""}))
    return clauses


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _posting(text: Column, trigrams: list[str]) -> Column:
    """One bit for each of at most 63 trigrams: whether the lower-cased text contains it."""
    bits = [F.when(F.contains(text, F.lit(t)), F.lit(1 << k)).otherwise(F.lit(0).cast("long")) for k, t in enumerate(trigrams)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _holds(posting: list[Column], place: dict[str, tuple[int, int]], trigrams: frozenset[str]) -> Column:
    masks: dict[int, int] = {}
    for trigram in trigrams:
        column, bit = place[trigram]
        masks[column] = masks.get(column, 0) | 1 << bit
    return _all([posting[c].bitwiseAND(F.lit(m)) == F.lit(m) for c, m in sorted(masks.items())])


def _spans(text: Column, rule: Rule, at: int) -> Column:
    """Spans of the rule's leftmost non-overlapping matches, in code points."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), tested.alias("tested"))
    span_type = "array<struct<start:int,at:int,end:int,kind:string>>"
    start = F.struct(F.lit(0).alias("pos"), F.array().cast(span_type).alias("out"))

    def step(state: Column, part: Column) -> Column:
        begin = state["pos"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(at).alias("at"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        fits = F.coalesce(F.length(part["tested"]) >= rule.least, F.lit(False))
        return F.struct(
            end.alias("pos"),
            F.when(fits, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"),
        )

    found = F.aggregate(parts, start, step, lambda s: s["out"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(span_type))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` after its columns: an array of (start, at, end, kind).

    ``start`` and ``end`` count code points, ``end`` exclusive; ``at`` is the rule's position in
    ``rules``. Spans are ordered by start, then by rule. A null text counts as empty and has none;
    an empty table gives an empty result.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for some in clause for t in some})
    groups = [trigrams[k : k + 63] for k in range(0, len(trigrams), 63)]
    place = {t: (g, k) for g, group in enumerate(groups) for k, t in enumerate(group)}
    body = F.coalesce(F.col(text), F.lit(""))
    posted = docs.drop("secrets").withColumn(
        "_postings",
        let(F.lower(body), lambda low: F.array(*(_posting(low, group) for group in groups))),
    )
    posting = [F.get("_postings", F.lit(g)) for g in range(len(groups))]
    found = []
    for at, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        possible = _all(
            [reduce(lambda a, b: a | b, (_holds(posting, place, some) for some in clause)) for clause in query]
        )
        found.append(F.when(possible, _spans(body, rule, at)))
    listed = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    return posted.withColumn("secrets", listed).drop("_postings")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
