"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Two texts are linked when their shingle sets share at least ``percent`` of all shingles in either.
No pair is sampled or missed:

1. Shingle hashes are dealt by value to buckets, where those that occur in one set only stand out.
   A set can have a partner only if ``percent`` of its shingles occur elsewhere, and then one of its
   rarest shared shingles is also among its partner's. Most documents end here, whatever long
   passages they share. The hashes travel in packed arrays, and every one comes back to the chunk of
   documents it came from with the number of sets that hold it.
2. Sets with a common rare shingle form blocks. A large block is cut into slices, and every two
   slices meet in one task.
3. In a task the sets, ordered from the most to the least frequent shingle, form a prefix tree.
   Walking it counts the overlap of each path with all other sets at once, so sets that begin alike
   share the work. A subtree is left out when the shingles that remain below cannot make up for
   those that are missing.
4. Groups are the connected components of the links. Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.components import connected_components
from grantlens.llm.shared import join_groups, shuffle_partitions, written

# Shingles and documents in a chunk. Places in a chunk have 16 bits, the last value marks shingles
# that several of its documents hold.
CHUNK_SHINGLES = 1 << 20
SEVERAL = (1 << 16) - 1
LOW = np.uint64((1 << 48) - 1)
# Shingles in a slice of a block.
SLICE_SHINGLES = 1 << 18


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Distinct 64-bit hashes of the word n-grams of a text, A-Z lower-cased, in order.

    A text with fewer words than ``width`` is one n-gram; without words it has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) > width:
        pieces = list(map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False)))
    else:
        pieces = [b" ".join(words)] if words else []
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(0)), np.uint64, len(pieces)))


MAPPED = (
    "place int, chunk long, tokens binary, docs binary, counts binary, "
    "ids array<long>, sizes array<long>, sets array<long>"
)
RETURNED = MAPPED.removeprefix("place int, ")
SETS = "id long, n_shingles long, set_id long, shingles array<long>, rare int"


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[f[0] for f in fields])


def _chunk_rows(ids: list[int | None], hashes: list[np.ndarray], bits: int) -> list[tuple]:
    """A chunk's shingles for every bucket, and what the chunk keeps to put the answers together."""
    sets = [xxhash.xxh64_intdigest(h.tobytes()) for h in hashes]
    first = {s: k for k, s in reversed(list(enumerate(sets)))}
    kept = [k for k, s in enumerate(sets) if first[s] == k]
    # A shingle is known by its bucket and its last 48 bits.
    known = LOW | np.uint64(((1 << bits) - 1) << (64 - bits))
    tokens = np.concatenate([hashes[k] for k in kept]) & known
    docs = np.repeat(np.array(kept, dtype=np.uint64), [len(hashes[k]) for k in kept])
    order = np.argsort(tokens, kind="stable")
    tokens, docs = tokens[order], docs[order]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else order
    counts = np.diff(np.append(starts, len(tokens)))
    distinct = tokens[starts]
    packed = (distinct & LOW) << np.uint64(16) | np.where(counts > 1, np.uint64(SEVERAL), docs[starts])
    several = np.repeat(counts > 1, counts)
    chunk = xxhash.xxh64_intdigest(repr((ids[0], ids[-1], len(ids), sets[0], sets[-1]))) >> 1
    signed = np.array(sets, dtype=np.uint64).view(np.int64).tolist()
    own = (
        -1 - chunk % (1 << bits), chunk, tokens[several].tobytes(), docs[several].astype(np.uint16).tobytes(), None,
        ids, [len(h) for h in hashes], [s if len(h) else None for s, h in zip(signed, hashes, strict=True)],
    )
    ends = np.searchsorted(distinct >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    rows = [own]
    for bucket in np.flatnonzero(np.diff(ends)).tolist():
        part = slice(ends[bucket], ends[bucket + 1])
        more = counts[part][counts[part] > 1].astype(np.uint32)
        rows.append((bucket, chunk, packed[part].tobytes(), None, more.tobytes(), None, None, None))
    return rows


def _map_batches(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    ids, hashes, total = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            ids.append(doc_id.as_py())
            hashes.append(shingle_hashes(text.as_py(), width))
            total += len(hashes[-1])
            if total >= CHUNK_SHINGLES or len(ids) == SEVERAL:
                yield from _rows(_chunk_rows(ids, hashes, bits), MAPPED).to_batches()
                ids, hashes, total = [], [], 0
    if ids:
        yield from _rows(_chunk_rows(ids, hashes, bits), MAPPED).to_batches()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v or b"" for v in column.to_pylist()), dtype=kind)


def _count_bucket(rows: pa.Table, bits: int) -> pa.Table:
    """The shingles of a bucket that several sets hold, with their number, for the chunks they are from."""
    place = rows.column("place")[0].as_py()
    if place < 0:
        return rows.drop_columns("place")
    packed = _joined(rows.column("tokens"), np.uint64)
    lengths = [len(v.as_py()) // 8 for v in rows.column("tokens")]
    chunks = np.repeat(np.arange(len(lengths)), lengths)
    tokens, docs = packed >> np.uint64(16), (packed & np.uint64(SEVERAL)).astype(np.uint16)
    held = np.ones(len(packed), dtype=np.int64)
    held[docs == SEVERAL] = _joined(rows.column("counts"), np.uint32)
    order = np.argsort(tokens, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(tokens[order]) != 0))
    sums = np.repeat(np.add.reduceat(held[order], starts), np.diff(np.append(starts, len(order))))
    order, sums = order[sums > 1], sums[sums > 1]
    back = np.argsort(chunks[order], kind="stable")
    order, sums = order[back], np.minimum(sums[back], (1 << 32) - 1).astype(np.uint32)
    whole = tokens[order] | np.uint64(place << (64 - bits))
    ends = np.searchsorted(chunks[order], np.arange(len(lengths) + 1))
    names = rows.column("chunk").to_pylist()
    return _rows(
        [
            (names[k], whole[a:b].tobytes(), docs[order[a:b]].tobytes(), sums[a:b].tobytes(), None, None, None)
            for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
            if b > a
        ],
        RETURNED,
    )


def _gather_chunk(rows: pa.Table, percent: int) -> pa.Table:
    """The documents of a chunk; those that can have a partner with their shared shingles, rarest first."""
    own = [r for r in rows.to_pylist() if r["ids"] is not None]
    answers = rows.filter(pa.compute.is_null(rows.column("ids")))
    tokens, docs, held = (
        _joined(answers.column(c), kind) for c, kind in (("tokens", np.uint64), ("docs", np.uint16), ("counts", np.uint32))
    )
    found = []
    for part in own:
        several = docs == SEVERAL
        order = np.argsort(tokens[several])
        known, known_held = tokens[several][order], held[several][order]
        more = np.frombuffer(part["tokens"], dtype=np.uint64)
        all_tokens = np.concatenate([tokens[~several], more])
        all_docs = np.concatenate([docs[~several], np.frombuffer(part["docs"], dtype=np.uint16)])
        all_held = np.concatenate([held[~several], known_held[np.searchsorted(known, more)]])
        order = np.lexsort((all_tokens, all_held, all_docs))
        ends = np.searchsorted(all_docs[order], np.arange(len(part["ids"]) + 1))
        shingles = all_tokens[order].view(np.int64)
        for k, (doc_id, size, set_id) in enumerate(zip(part["ids"], part["sizes"], part["sets"], strict=True)):
            shared, need = int(ends[k + 1] - ends[k]), -(-size * percent // 100)
            fits = size > 0 and shared >= need
            listed = shingles[ends[k] : ends[k + 1]].tolist() if fits else None
            found.append((doc_id, size, set_id, listed, shared - need + 1 if fits else None))
    return _rows(found, SETS)


def shingle_sets(docs: DataFrame, width: int, percent: int, id_column: str, text: str) -> DataFrame:
    """One row per document: its number of shingles, its set and, where a partner is possible, the shingles
    that other sets share, rarest first. One of the first ``rare`` is also among a partner's ``rare``.

    Of equal sets in a chunk only one has the shingles. A text without words has no set.
    """
    bits = min(max(shuffle_partitions(docs.sparkSession) - 1, 1).bit_length() + 1, 16)
    mapped = docs.select(F.col(id_column).cast("long"), F.col(text).cast("string")).mapInArrow(
        partial(_map_batches, width=width, bits=bits), MAPPED
    )
    counted = mapped.groupBy("place").applyInArrow(lambda rows: _count_bucket(rows, bits), RETURNED)
    return counted.groupBy("chunk").applyInArrow(lambda rows: _gather_chunk(rows, percent), SETS)


def tree_links(
    sets: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links between the sets, as positions, that connect all linked sets of different ``sides``.

    Sets of one side are compared too if all are on it. ``sets`` hold the shared shingles, ``sizes``
    count all. Walks a prefix tree of the sets.
    """
    total = len(sets)
    _, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), dtype=np.uint32)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ranks, owner = place[ranks], np.repeat(np.arange(total), [len(s) for s in sets])
    by_rank = np.argsort(ranks, kind="stable")
    holders = np.split(owner[by_rank], np.cumsum(np.sort(counts)[::-1])[:-1])
    shared = counts[np.argsort(-counts, kind="stable")] > 1
    by_set = np.lexsort((ranks, owner))
    by_set = by_set[shared[ranks[by_set]]]
    paths = np.split(ranks[by_set], np.searchsorted(owner[by_set], np.arange(1, total)))
    order = sorted(range(total), key=lambda k: paths[k].astype(">u4").tobytes())
    paths = [paths[k] for k in order]
    lengths = np.array([len(p) for p in paths])
    many = bool(sides.min() != sides.max())
    label = np.arange(total)
    links = []
    stack = [(0, total, 0, np.zeros(total, dtype=np.int64))]
    while stack:
        low, high, depth, overlap = stack.pop()
        inside = np.array(order[low:high])
        # The best that any set below can reach with each other set.
        best = overlap + (lengths[low:high].max() - depth)
        able = (100 + percent) * best >= percent * (sizes + sizes[inside].min())
        if high - low == 1:
            able[inside[0]] = False
        if not able.any():
            continue
        a, b = paths[low][depth:], paths[high - 1][depth:]
        common = min(len(a), len(b))
        differ = np.flatnonzero(a[:common] != b[:common])
        step = int(differ[0]) if len(differ) else common
        if step:
            overlap = overlap + np.bincount(np.concatenate([holders[r] for r in a[:step]]), minlength=total)
            depth += step
        while low < high and lengths[low] == depth:
            at = order[low]
            linked = (100 + percent) * overlap >= percent * (sizes + sizes[at])
            linked &= label != label[at]
            if many:
                linked &= sides != sides[at]
            for other in np.unique(label[linked]).tolist():
                links.append((at, int(np.flatnonzero(linked & (label == other))[0])))
                label[label == other] = label[at]
            low += 1
        if low < high:
            branches = np.array([p[depth] for p in paths[low:high]])
            cuts = [0, *(np.flatnonzero(np.diff(branches)) + 1).tolist(), high - low]
            stack.extend((low + x, low + y, depth, overlap) for x, y in zip(cuts[:-1], cuts[1:], strict=True))
    return links


def _join_tasks(rows: pa.Table, percent: int) -> pa.Table:
    """Links of all tasks that share a partition."""
    rows = rows.sort_by([("block", "ascending"), ("i", "ascending"), ("j", "ascending"), ("set_id", "ascending")])
    keys = np.stack([rows.column(c).to_numpy() for c in ("block", "i", "j")])
    cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
    found = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = rows.slice(a, b - a)
        names = part.column("set_id").to_pylist()
        sets = [s.values.to_numpy() for s in part.column("shingles")]
        links = tree_links(sets, part.column("n_shingles").to_numpy(), part.column("side").to_numpy(), percent)
        found += [(names[x], names[y]) for x, y in links]
    return _rows(found, "a long, b long")


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """(``a``, ``b``): links that connect all sets of ``shingle_sets`` that are similar enough."""
    sets = written(
        sets.where("shingles IS NOT NULL").select("set_id", "n_shingles", "shingles", "rare").dropDuplicates(["set_id"]),
        "shingle-sets",
    )
    rare = sets.select("set_id", F.explode(F.slice("shingles", F.lit(1), F.col("rare"))).alias("shingle"))
    firsts = rare.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last")
    near = rare.join(firsts.drop("last"), "shingle").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    blocks = connected_components(near).select(F.col("node").alias("set_id"), F.col("component").alias("block"))
    members = written(sets.drop("rare").join(blocks, "set_id"), "set-blocks")
    weights = members.groupBy("block").agg(F.sum(F.size("shingles")).alias("weight"))
    slices = weights.select("block", F.ceil(F.col("weight") / SLICE_SHINGLES).cast("int").alias("slices"))
    side = F.pmod(F.xxhash64("set_id"), F.col("slices")).cast("int")
    dealt = (
        members.join(slices, "block")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")})
        .select("block", "i", "j", "side", "set_id", "n_shingles", "shingles")
    )
    # Small blocks share a task.
    volume = weights.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    tasks = max(shuffle_partitions(sets.sparkSession), volume // SLICE_SHINGLES)
    task = F.pmod(F.xxhash64("block", "i", "j"), F.lit(tasks))
    return dealt.groupBy(task).applyInArrow(lambda rows: _join_tasks(rows, percent), "a long, b long")


def label_similar(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document itself included. A text with
    fewer words than ``width`` is one shingle; an empty or null text has none and is linked with
    nothing. Rows with a null id keep it, and take part like others. An empty table gives an empty result.
    """
    sets = written(shingle_sets(docs, width, percent, id_column, text), "document-sets")
    marked = sets.select("id", "n_shingles", "set_id")
    groups = written(
        marked.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")),
        "set-groups",
    )
    rows = groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = written(connected_components(set_links(sets, percent)), "set-components")
    joined = groups.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    firsts = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("least"))
    labelled = joined.join(firsts, "component", "left").select("set_id", "n", F.coalesce("least", "first").alias("component_id"))
    return join_groups(marked, labelled, "set_id", "n", "id", rows).select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
