"""Near duplicates by SimHash, searched with the generalised pigeonhole principle.

``fingerprints`` gives every text 64 bits. Two texts are linked when at most ``max_bits`` of them
differ, and linked texts form groups. The search works on distinct fingerprints:

1. Correlated bits are grouped into parts. If parts get thresholds t with sum(t + 1) = max_bits + 1,
   two linked fingerprints differ in at most t bits of some part. Dynamic programming picks the
   thresholds, which may differ and may leave a part out, with the least estimated work.
2. A threshold t becomes masks: the part with each choice of t bits left out. Linked fingerprints
   agree under some mask, so equal masked values are the candidates.
3. Pairs are verified inside each set of candidates. A set with more than ``MAX_PAIRED`` members
   is not paired up: each member emits itself with one bit flipped, for every bit, and two members
   at distance two or less share such a value. The work stays proportional to the members, and
   a value is shared by at most 65 distinct fingerprints.
4. Groups are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.components import connected_components
from grantlens.llm.shared import join_groups, written

BITS = 64
MAX_PAIRED = 64
# Rows for which the pair counts of a part are estimated per emitted key.
KEY_COST = 1.0


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of a text: the majority of each bit over its shingles' hashes."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    if len(parts) > shingle:
        pieces = list(map(b" ".join, zip(*(parts[k:] for k in range(shingle)), strict=False)))
    else:
        pieces = [b" ".join(parts)]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, pieces, repeat(42)), dtype=np.uint64, count=len(pieces)
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _hash_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [simhash(text.as_py(), shingle) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.int64())], names=["id", "fingerprint"]
        )


def fingerprints(docs: DataFrame, shingle: int, id_column: str, text: str) -> DataFrame:
    """(``id``, ``fingerprint``) of every row. A-Z are lower-cased; words are split at white space."""
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        partial(_hash_batches, shingle=shingle), "id long, fingerprint long"
    )


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    together = np.zeros((BITS, BITS), dtype=np.int64)
    for batch in batches:
        values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits = bits.astype(np.float32)
        together += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BITS * BITS)), pa.array(together.ravel())], names=["cell", "n"]
    )


def group_bits(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` equal parts, each grown by the bit most correlated with it."""
    share = together / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    left, grouped = set(range(BITS)), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        rest = sorted(left)
        part = [max(rest, key=lambda b: related[b, rest].sum())]
        left.discard(part[0])
        while len(part) < size:
            best = max(sorted(left), key=lambda b: related[b, part].sum())
            part.append(best)
            left.discard(best)
        grouped.append(sorted(part))
    return grouped


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost and sum(threshold + 1) = ``budget``.

    ``costs[part][threshold + 1]`` is the cost of a threshold; -1 leaves the part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for step, more in enumerate(part):
                at = used + step
                if at <= budget and (at not in grown or cost + more < grown[at][0]):
                    grown[at] = (cost + more, [*chosen, step - 1])
        best = grown
    return best[budget]


def _mask(bits: list[int]) -> int:
    return int(np.array(sum(1 << b for b in bits), dtype=np.uint64).view(np.int64))


def choose_masks(distinct: DataFrame, total: int, max_bits: int) -> list[int]:
    """Masks under which any two fingerprints at most ``max_bits`` apart agree at least once."""
    counted = distinct.select("fingerprint").mapInArrow(_bit_counts, "cell long, n long")
    together = np.zeros(BITS * BITS, dtype=np.int64)
    for cell, n in counted.groupBy("cell").agg(F.sum("n")).collect():  # one row per pair of bits
        together[cell] = n
    together = together.reshape(BITS, BITS)
    splits = [group_bits(together, total, parts) for parts in range(2, max_bits + 2)] or [
        [list(range(BITS))]
    ]
    values = F.explode(
        F.array(
            *(
                F.struct(F.lit(s * BITS + p).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(bits))).alias("value"))
                for s, split in enumerate(splits)
                for p, bits in enumerate(split)
            )
        )
    )
    same = (
        distinct.select(values.alias("v")).groupBy("v").count().groupBy("v.part")
        .agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2))
    )
    pairs = dict(map(tuple, same.collect()))  # one row per part
    ones = np.diag(together) / max(total, 1)
    plans = []
    for s, split in enumerate(splits):
        costs = []
        for p, bits in enumerate(split):
            # Leaving a bit out keeps the pairs that agree on it and adds those that differ.
            gain = sum(1 / (ones[b] ** 2 + (1 - ones[b]) ** 2) - 1 for b in bits)
            cost, keys, found = [0.0], 1.0, pairs.get(s * BITS + p, 0.0)
            for threshold in range(max_bits + 1):
                cost.append(keys * KEY_COST * total + found)
                keys *= (len(bits) - threshold) / (threshold + 1)
                found *= 1 + gain / (threshold + 1)
            costs.append(cost)
        cost, thresholds = allocate(costs, max_bits + 1)
        plans.append((cost, split, thresholds))
    _, split, thresholds = min(plans, key=lambda plan: plan[0])
    return [
        _mask([b for b in bits if b not in out])
        for bits, threshold in zip(split, thresholds, strict=True)
        if threshold >= 0
        for out in combinations(bits, threshold)
    ]


def links(distinct: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Verified links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart."""
    mask_list = F.array(*map(F.lit, masks))
    keys = distinct.select(
        "fingerprint",
        F.explode(
            F.transform(mask_list, lambda m: F.struct(m.alias("m"), m.bitwiseAND(F.col("fingerprint")).alias("v")))
        ).alias("key"),
    )
    sizes = keys.groupBy("key").count().where("count > 1")
    members = written(keys.join(sizes, "key"), "candidates")
    near = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits
    small = (
        members.where(F.col("count") <= MAX_PAIRED)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("f"))
        .select(
            F.explode(
                F.flatten(
                    F.transform(
                        "f",
                        lambda a: F.transform(
                            F.filter("f", lambda b: (a < b) & near(a, b)),
                            lambda b: F.struct(a.alias("a"), b.alias("b")),
                        ),
                    )
                )
            ).alias("l")
        )
        .select("l.*")
    )
    # At most max_bits apart: both reach a common value by flipping at most half of that, rounded up.
    reach = [0, *(_mask(list(bits)) for k in range(1, (max_bits + 1) // 2 + 1) for bits in combinations(range(BITS), k))]
    around = (
        members.where(F.col("count") > MAX_PAIRED)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.transform(F.array(*map(F.lit, reach)), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    )
    # For odd max_bits one of the two flips a bit less. Such a member is near enough to all that share
    # the value, so the links go to it.
    flips = F.bit_count(F.col("value").bitwiseXOR(F.col("fingerprint")))
    dense = (
        around.groupBy("value")
        .agg(
            F.min(F.when(flips <= max_bits // 2, F.col("fingerprint"))).alias("hub"),
            F.collect_list("fingerprint").alias("f"),
        )
        .where(F.size("f") > 1)
        .select("hub", F.explode("f").alias("other"))
        .where("hub <> other")
        .select(F.least("hub", "other").alias("a"), F.greatest("hub", "other").alias("b"))
    )
    return small.unionByName(dense).distinct()


def label_near_copies(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document itself included. A text with
    fewer words than a shingle is one shingle; a text without words, or null, has fingerprint zero
    and is linked like any other. An empty table gives an empty result.
    """
    marked = written(fingerprints(docs, shingle, id_column, text), "fingerprints")
    groups = written(
        marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")),
        "fingerprint-groups",
    )
    total, rows = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    masks = choose_masks(groups, total, max_bits)
    parts = connected_components(links(groups, masks, max_bits))
    joined = groups.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = joined.where(F.col("component").isNotNull())
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = (
        linked.join(firsts, "component")
        .select("fingerprint", "n", "component_id")
        .unionByName(
            joined.where(F.col("component").isNull()).select(
                "fingerprint", "n", F.col("first").alias("component_id")
            )
        )
    )
    return join_groups(marked, labelled, "fingerprint", "n", "id", rows).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )
