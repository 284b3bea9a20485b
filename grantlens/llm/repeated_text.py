"""Removal of long repeated passages, by prefix-free parsing of the corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts earlier in the corpus.

**Parse.** A rolling hash triggers phrases: every start of a ``LENGTH``-byte string belongs to the
smallest hash among the first ``WINDOW`` positions of that string. Starts with the same trigger form
a phrase, whose text reaches to the end of its last string. Triggers depend on the string's bytes
only, so equal strings anywhere lie at the same place around equal triggers.

**Dictionary.** Equal phrases are one entry, with the first place where it occurs. All strings of a
later occurrence are repeats. Highly repetitive text shrinks to few entries.

**Suffixes.** Strings may also repeat across different entries around the same trigger. Only such
entries are split, into blocks of ``BLOCK`` neighbouring suffixes and then into single suffixes, and
grouped again by their bytes. Equal suffixes and the first places of their entries give the corpus
order of equal strings.

Phrases that occur once are most of a usual corpus. Bit filters of a fixed largest size keep them
out of the shuffles; what a filter lets through by mistake is told apart by the grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import written

LENGTH = 100
WINDOW = 64
BLOCK = 8
MAX_FILTER_BITS = 1 << 28
# Bytes of text that are parsed at once.
CHUNK = 1 << 20

_ODD = np.random.default_rng(7).integers(1 << 62, 1 << 63, size=(2, 32), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)  # the first k bytes of a word


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _hash_ranges(words: np.ndarray, start: np.ndarray, end: np.ndarray, most: int, seed: int = 0) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end`` (at most ``most``) for each pair of positions."""
    total = (end - start).astype(np.uint64) * _ODD[seed, 31]
    for k in range(-(-most // 8)):
        at = start + 8 * k
        left = np.clip(end - at, 0, 8)
        word = words[np.minimum(at, len(words) - 1)] & _KEEP[left]
        total += _mix((word + np.uint64(k + 1)) * _ODD[seed, k])
    return _mix(total)


def _phrases(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Words at every byte, and each phrase's text, first start, number of starts and trigger."""
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    raw = np.frombuffer(b"".join(texts) + bytes(LENGTH + 8), dtype=np.uint8)
    words = np.ndarray((len(raw) - 7,), dtype="<u8", buffer=raw, strides=(1,))
    rank = (words * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
    rank |= np.arange(len(words), dtype=np.uint64)
    width = 1
    while width < WINDOW:
        rank = np.minimum(rank[:-width], rank[width:])
        width *= 2
    trigger = (rank[: begins[-1]] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(np.arange(begins[-1]) + LENGTH <= begins[1:][owner])
    if not len(starts):
        return words, *(np.zeros(0, np.int64) for _ in range(4)), begins
    new = np.flatnonzero(np.diff(trigger[starts], prepend=-1) | (np.diff(owner[starts], prepend=-1) > 0))
    first = starts[new]
    return words, owner[first], first, np.diff(new, append=len(starts)), trigger[first], begins


def _place(ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of a place in the corpus, for the filters."""
    return _mix(ids.astype(np.uint64) * _ODD[0, 29] + _mix(start.astype(np.uint64) * _ODD[0, 30]))


def _in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _split(first: np.ndarray, count: np.ndarray, trigger: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut each run of starts where its distance to the trigger passes a multiple of ``size``."""
    start = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
    source = np.repeat(np.arange(len(first)), count)
    block = (trigger[source] - start) // size
    new = np.flatnonzero((np.diff(source, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    return source[new], start[new], np.diff(new, append=len(start)), block[new]


def _units(
    batches: Iterator[pa.RecordBatch], level: int, filters: list
) -> Iterator[pa.RecordBatch]:
    """Rows of a level: 0 hashes of all phrases' triggers; 1 phrases; 2 blocks; 3 single suffixes."""
    for batch in batches:
        texts, ids, held = [], [], 0
        for row in range(batch.num_rows):
            texts.append((batch.column(1)[row].as_py() or "").encode())
            ids.append(batch.column(0)[row].as_py())
            held += len(texts[-1])
            if held < CHUNK and row < batch.num_rows - 1:
                continue
            words, owner, first, count, trigger, begins = _phrases(texts)
            doc = np.array(ids, dtype=np.int64)[owner]
            key = _hash_ranges(words, trigger, trigger + LENGTH + 1 - WINDOW, LENGTH + 1 - WINDOW)
            texts, ids, held = [], [], 0
            if level == 0:
                yield pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(32)).astype(np.int64))], names=["cell"])
                continue
            most = LENGTH + WINDOW
            chosen = _in(filters[0].value, key >> np.uint64(32))
            if level > 1:
                chosen &= _in(filters[1].value, _place(doc, first - begins[owner]))
            doc, owner, first, count, trigger, key = (x[chosen] for x in (doc, owner, first, count, trigger, key))
            if level > 1 and len(first):
                source, first, count, block = _split(first, count, trigger, BLOCK)
                doc, owner, trigger = doc[source], owner[source], trigger[source]
                last = trigger - BLOCK * block  # the last start that the block can hold
                most = LENGTH + BLOCK
                key = _hash_ranges(words, last, last + LENGTH + 1 - BLOCK, LENGTH + 1 - BLOCK, seed=1)
            if level > 2 and len(first):
                chosen = _in(filters[2].value, _place(doc, first - begins[owner]))
                doc, owner, first, count, trigger = (x[chosen] for x in (doc, owner, first, count, trigger))
                source, first, count, _ = _split(first, count, trigger, 1)
                doc, owner = doc[source], owner[source]
                most = LENGTH
                key = _hash_ranges(words, first, first + LENGTH, LENGTH, seed=1)
            text = _hash_ranges(words, first, first + count - 1 + LENGTH, most)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc),
                    pa.array((first - begins[owner]).astype(np.int64)),
                    pa.array(count.astype(np.int32)),
                    pa.array(key.view(np.int64)),
                    pa.array(text.view(np.int64)),
                ],
                names=["id", "start", "count", "key", "text"],
            )


def _filter(hashes: DataFrame, column: str):
    """Broadcast bit filter over the low bits of ``column``: at most ``MAX_FILTER_BITS`` bits."""
    bits = min(MAX_FILTER_BITS, 1 << max(16, (hashes.count() * 32).bit_length()))
    at = F.col(column).bitwiseAND(F.lit(bits - 1))
    set_bits = hashes.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    )
    table, found = np.zeros(bits // 64, dtype=np.uint64), set_bits.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def _place_hashes(places: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _place(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["place"])

    return places.select("id", "start").mapInArrow(hashed, "place long")


def _mark(level: int, start: str, count: str, first: int) -> Column:
    """A unit as one number: its start, its level, its number of starts, whether it is a first place."""
    return ((F.col(start) * 4 + level) * 128 + F.col(count)) * 2 + first


def _covered(size: int, marks: np.ndarray) -> np.ndarray:
    """Which bytes the repeated strings cover: those of all marked units but the first places."""
    first = marks & 1 == 1
    later = marks[~first & ~np.isin(marks | 1, marks[first])] >> 1
    start, count = later >> 9, later & 127
    edge = np.bincount(start, minlength=size + 1) - np.bincount(start + count - 1 + LENGTH, minlength=size + 1)
    return np.cumsum(edge[:-1]) > 0


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "removed", "kept_text"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            out: list[list] = [[] for _ in names]
            part = batch.slice(at, 500)
            bounds, marks = part.column(2).offsets.to_numpy(), part.column(2).values.to_numpy()
            for row, doc in enumerate(part.column(0).to_pylist()):
                raw, spans = (part.column(1)[row].as_py() or "").encode(), []
                kept = raw
                if bounds[row] < bounds[row + 1]:
                    gone = _covered(len(raw), marks[bounds[row] : bounds[row + 1]])
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
                    spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                for column, value in zip(out, (doc, len(raw), spans, kept), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=names)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``removed``, ``kept_text``) for every document.

    ``removed`` lists the maximal removed runs of bytes (``start``, ``end``), ``kept_text`` is what is
    left, as bytes. The order of the corpus is that of the ids, then of the positions. Rows with a
    null id come last. Every row is a document of its own; rows that share an id follow each other
    in any order. A null text counts as empty, a text shorter than ``LENGTH`` bytes is kept, an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    if not rows.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty():
        # Stored, so that every row has the same number in each pass.
        numbered = rows.orderBy(F.col("id").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id())
        numbered = written(numbered, "numbered-texts")
        names = numbered.select("row", F.col("id").alias(id_column))
        cleaned = remove_repeats(numbered.drop("id"), "row", "text")
        return cleaned.join(names, "row").select(id_column, "n_bytes", "removed", "kept_text")
    greatest, unnamed = rows.agg(F.coalesce(F.max("id"), F.lit(-1)), F.count_if(F.col("id").isNull())).first()
    if unnamed:
        # Stored, so that every row has the same key in each pass.
        keyed = rows.where("id IS NULL").withColumn("id", F.lit(greatest) + 1 + F.monotonically_increasing_id())
        rows = rows.where("id IS NOT NULL").unionByName(written(keyed, "texts-without-id"))
    schema = "id long, start long, count int, key long, text long"
    cells = rows.mapInArrow(partial(_units, level=0, filters=[]), "cell long")
    filters = [_filter(written(cells.groupBy("cell").count().where("count > 1").select("cell"), "repeated-triggers"), "cell")]
    marks = []
    for level in (1, 2, 3):
        units = written(rows.mapInArrow(partial(_units, level=level, filters=filters), schema), "phrases")
        entries = written(
            units.groupBy("key", "text").agg(F.min(F.struct("id", "start", "count")).alias("first")), "dictionary"
        )
        marks.append(units.select("id", _mark(level, "start", "count", 0).alias("mark")))
        marks.append(entries.select("first.id", _mark(level, "first.start", "first.count", 1).alias("mark")))
        if level < 3:
            shared = entries.groupBy("key").count().where("count > 1").select("key")
            split = written(entries.join(shared, "key", "left_semi").select("first.id", "first.start"), "shared-entries")
            filters.append(_filter(written(_place_hashes(split), "places"), "place"))
    found = marks[0]
    for more in marks[1:]:
        found = found.unionByName(more)
    by_document = found.groupBy("id").agg(F.collect_list("mark").alias("marks"))
    return (
        rows.join(by_document, "id", "left")
        .select("id", "text", "marks")
        .mapInArrow(_remove, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_text binary")
        .withColumn("id", F.when(F.col("id") <= greatest, F.col("id")))
        .withColumnRenamed("id", id_column)
    )
