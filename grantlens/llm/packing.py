"""Packing tokenised documents into sequences of a fixed length.

``token_pieces`` turns texts into pieces of at most ``capacity`` token ids. ``pack`` places them:
the lengths of all pieces form a histogram with at most ``capacity`` entries, and packing patterns
are made for it instead of for the pieces. Lengths are placed longest first, each into the emptiest
pattern that still has room (shortest-pack-first), splitting a pattern's count where fewer are
needed. A piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import running_total, shuffle_partitions, written

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
# White space of this length is more than the fast encoder's pattern search takes.
LONG_RUN = 50_000
LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def load_encoding(packed: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE ``tokenizer.json``, given as its compressed bytes."""
    spec = json.loads(zlib.decompress(packed))
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    byte = _byte_of_character()
    ranks = {
        bytes(byte[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encoder(packed: bytes) -> Callable[[str], list[int]]:
    """The ids of a text. Texts with very long runs of white space go to the slower encoder, as the
    pattern search of the fast one gives up on them."""
    fast = load_encoding(packed)
    slow: list[tokenizers.Tokenizer] = []

    def encode(text: str) -> list[int]:
        if len(text) < LONG_RUN or not LONG_SPACE.search(text):
            return fast.encode(text, allowed_special="all")
        if not slow:
            slow.append(tokenizers.Tokenizer.from_str(zlib.decompress(packed).decode()))
        return slow[0].encode(text, add_special_tokens=False).ids

    return encode


def _cut(batches: Iterator[pa.RecordBatch], packed: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = _encoder(packed)
    names = ["id", "start", "length", "doc_tokens", "ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            columns: list[list] = [[] for _ in names]
            part = batch.slice(at, 500)
            for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                found = encode(text.as_py() or "")
                found.append(END_ID)
                raw = np.array(found, dtype="<u4").tobytes()
                for start in range(0, len(found), capacity):
                    ids = raw[4 * start : 4 * (start + capacity)]
                    for column, value in zip(columns, (doc, start, len(ids) // 4, len(found), ids), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, ``start``, ``length``, ``doc_tokens``, ``ids``): the documents' tokens in pieces.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, read once by the caller's
    process. Every document ends with id 0; a null text counts as empty and is that id alone.
    ``ids`` holds little-endian unsigned 32-bit ids.
    """
    with open(tokenizer, "rb") as file:
        packed = zlib.compress(file.read())
    return (
        docs.select(F.col(id_column).cast("long"), F.col(text).cast("string"))
        .mapInArrow(
            partial(_cut, packed=packed, capacity=capacity),
            "id long, start long, length long, doc_tokens long, ids binary",
        )
        .withColumnRenamed("id", id_column)
    )


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(count, lengths) of each pattern for the pieces counted in ``histogram`` by length."""
    open_packs: dict[int, list[tuple[int, list[int]]]] = {}  # by tokens used
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u in open_packs if u + length <= capacity), default=0)
            if used:
                count, lengths = open_packs[used].pop()
                placed = min(count, left)
                if count > placed:
                    open_packs[used].append((count - placed, lengths))
                if not open_packs[used]:
                    del open_packs[used]
            else:
                placed, lengths = left, []
            open_packs.setdefault(used + length, []).append((placed, [*lengths, length]))
            left -= placed
    return [pack for used in sorted(open_packs) for pack in open_packs[used]]


def pack(pieces: DataFrame, capacity: int, id_column: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` after its columns.

    ``pieces`` has an id, ``start`` and ``length`` (1 to ``capacity``) and any other columns. Each
    sequence holds at most ``capacity`` tokens, from offset 0 without gaps. Pieces of one length are
    ranked by a hash of their id, then by id and start; rows that repeat all of these may swap
    places. An empty table gives an empty result.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    counted = pieces.groupBy("length").count().collect()  # at most one row for each length
    slots, next_rank, sequence = [], {}, 0
    for count, lengths in packing_patterns({r["length"]: r["count"] for r in counted}, capacity):
        offset = 0
        for length in lengths:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + count
            slots.append((length, rank, sequence, offset))
            offset += length
        sequence += count
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) | table[:, 1]

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) | rank.to_numpy(np.int64)
        slot = table[np.searchsorted(keys, wanted, side="right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + rank.to_numpy() - slot[:, 1], "offset": slot[:, 3]})

    spread = pieces.withColumn(
        "_part", F.pmod(F.xxhash64(id_column, "start"), F.lit(shuffle_partitions(pieces.sparkSession)))
    )
    ranked = running_total(
        spread, ["length", "_part"], [F.xxhash64(id_column), id_column, "start"], F.lit(1), "_rank", ["length"]
    )
    return (
        ranked.withColumn("_place", place("length", "_rank"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )
