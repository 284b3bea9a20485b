"""Communities of research field groups that projects combine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.lists import is_level
from grantlens.operators.labels import explode_labels

# A step must raise the modularity by more than this, which rounding can't feign.
LEAST_GAIN = 1e-12


def field_links(p: DataFrame) -> DataFrame:
    """(``field``, ``other``, ``weight``): rows that list both field groups, each pair once.

    A field also has a row with itself, of weight 0, so that fields without links are there too.
    """
    groups = F.array_sort(F.array_distinct(F.filter("fields", lambda label: is_level(label, 4))))
    # Rows with equal groups are counted before they are paired up.
    rows = p.select(groups.alias("groups")).where(F.size("groups") > 0).groupBy("groups").agg(F.count(F.lit(1)).alias("n"))
    named = explode_labels(rows, "groups", "field", "groups", "n")
    pairs = named.select("field", F.explode("groups").alias("other"), "n").where("other >= field")
    return pairs.groupBy("field", "other").agg(
        F.sum(F.when(F.col("field") < F.col("other"), F.col("n")).otherwise(0)).alias("weight")
    )


def _best_moves(links: np.ndarray, strength: np.ndarray, group: np.ndarray) -> bool:
    """Move single nodes to the group that gains most until none gains. Whether any moved."""
    total, moved, again = links.sum() / 2, False, True
    held = np.bincount(group, strength, minlength=len(group))
    while again:
        again = False
        for node in range(len(group)):
            own = group[node]
            held[own] -= strength[node]
            towards = np.bincount(group, links[node], minlength=len(group))
            gain = towards / total - strength[node] * held / (2 * total**2)
            if gain.max() > gain[own] + LEAST_GAIN:
                group[node] = own = int(gain.argmax())
                again = moved = True
            held[own] += strength[node]
    return moved


def _best_merge(links: np.ndarray, strength: np.ndarray, group: np.ndarray) -> bool:
    """Merge the two groups that gain most, if any do."""
    total = links.sum() / 2
    names, place = np.unique(group, return_inverse=True)
    member = np.eye(len(names))[place]
    held = strength @ member
    gain = member.T @ links @ member / total - np.outer(held, held) / (2 * total**2)
    np.fill_diagonal(gain, -1)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    if gain[a, b] <= LEAST_GAIN:
        return False
    group[group == names[b]] = names[a]
    return True


def find_communities(links: np.ndarray) -> np.ndarray:
    """Group of each node, given the symmetric matrix of link weights without a diagonal.

    The result can't be improved by moving one node or by merging two groups. A node without links
    is alone. The same matrix always gives the same groups.
    """
    strength, group = links.sum(axis=1).astype(float), np.arange(len(links))
    linked = np.flatnonzero(strength)
    if len(linked):
        inside, held, part = links[np.ix_(linked, linked)].astype(float), strength[linked], np.arange(len(linked))
        _best_moves(inside, held, part)
        while _best_merge(inside, held, part):
            _best_moves(inside, held, part)
        group[linked] = linked[part]
    return group


def field_communities(p: DataFrame) -> DataFrame:
    """(``field``, ``strength``, ``community``) of every 4-digit field group.

    ``strength`` is the summed weight of its links, ``community`` the first field, in code-point order,
    of its community. The rows are reduced to links by Spark. What is left has one node for each field
    group of the taxonomy, whose codes have four digits, however long the export; the grouping
    runs on that.
    """
    spark = p.sparkSession
    links = field_links(p).toArrow()
    fields = sorted({*links["field"].to_pylist(), *links["other"].to_pylist()})
    place = {f: k for k, f in enumerate(fields)}
    matrix = np.zeros((len(fields), len(fields)), dtype=np.int64)
    a, b = ([place[f] for f in links[c].to_pylist()] for c in ("field", "other"))
    np.add.at(matrix, (a, b), links["weight"].to_numpy())
    matrix += matrix.T
    group = find_communities(matrix)
    first = {g: fields[k] for k, g in reversed(list(enumerate(group.tolist())))}
    rows = [(f, int(s), first[g]) for f, s, g in zip(fields, matrix.sum(axis=1), group.tolist(), strict=True)]
    return spark.createDataFrame(rows, "field string, strength long, community string")
