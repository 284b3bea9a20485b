"""Licence notices, found by how well the wordings of a licence help to compress a text.

A word that licence texts use makes the words around it a candidate block. The block is compressed once
plainly and once with the wordings of each licence family as a raw dictionary. The families are ranked by
the size they save. From the best one down, the family's wordings are compared with the block word by
word, until one of them confirms a notice.

A long wording may differ in few words, none of them in the licence's name or version. A short notice
must match in every word, so a version or a condition such as "NC" always counts. It is a short template
or a lead such as "licensed under the" with one of the licence's usual names. Spellings of "licence"
and all years are the same word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache
from itertools import product

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licence and wording of each notice.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Released under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    (
        "GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    (
        "GPL-2.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("MIT", "The MIT License (MIT)"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MPL-2.0", "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("All-Rights-Reserved", "All rights reserved"),
    ("All-Rights-Reserved", "All rights are reserved"),
    ("Copyright", "Copyright (c)"),
    ("Copyright", "Copyright (c) 2000"),
    ("Copyright", "Copyright ©"),
    ("Copyright", "Copyright © 2000"),
    ("Copyright", "Copyright 2000"),
    ("Copyright", "© 2000"),
    ("Copyright", "© Copyright"),
    ("Copyright", "© Copyright 2000"),
)
# Short name, full name and versions of the GNU licences.
GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
# Headers that the GNU licences recommend, for this version or later ones and for this version only.
GNU_HEADERS = (
    (
        "-or-later",
        "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
        "Foundation, either version {version} of the License, or (at your option) any later version",
    ),
    (
        "",
        "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
        "Foundation, version {version} of the License",
    ),
    (
        "",
        "you can redistribute it and/or modify it under the terms of the {name} version {version} as published by "
        "the Free Software Foundation",
    ),
)
# Other licences with a version: short name, full names and versions.
VERSIONED = (
    ("Apache", ("Apache License", "Apache Software License"), ("1.1", "2.0")),
    ("MPL", ("Mozilla Public License",), ("1.1", "2.0")),
    ("EPL", ("Eclipse Public License",), ("1.0", "2.0")),
    ("EUPL", ("European Union Public License",), ("1.1", "1.2")),
)
# Licences without a version, by their names.
UNVERSIONED = (
    ("MIT", ("MIT License", "MIT/X11 License", "Expat License")),
    ("ISC", ("ISC License",)),
    ("BSD", ("BSD License",)),
    ("BSD-2-Clause", ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause License")),
    ("Unlicense", ("Unlicense",)),
    ("CC0-1.0", ("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal")),
)
# Conditions of the Creative Commons licences, each in its usual spellings.
CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share-Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No-Derivatives"),
}
COMMONS = ("BY", "BY-SA", "BY-NC", "BY-NC-SA", "BY-ND", "BY-NC-ND")
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# What leads to the name of a licence: a participle, "under" and one of these.
GIVEN = ("licensed", "released", "distributed", "redistributed", "available", "published", "provided", "shared", "offered")
TERMS = ("", "the", "a", "an", "the terms of", "the terms of the", "the terms of a", "terms of the", "the terms and conditions of the")
# Parts of words that make a candidate block, lower-cased; a participle before "under" makes one too.
CUES = ("licen", "permission", "redistribut", "rights", "copyright", "©", "unencumbered")
# A text with none of these parts, lower-cased, has no notice.
HINTS = (*CUES, *GIVEN)
# Words before the cue that belong to the block, and words after it: the longest template and some more.
BEFORE, AFTER = 12, 64
# With this strategy and a target length, zstandard leaves unmatched bytes as they are, so what a dictionary
# saves is what it matched, from four bytes on.
SETTINGS = {
    "strategy": zstandard.STRATEGY_FAST, "target_length": 1, "min_match": 4, "window_log": 18, "hash_log": 17, "chain_log": 6,
}
# Ends every block: with it each block has something to compress, so that a small saving is not rounded away.
PADDING = bytes(64)
# A long template is compared word by word if the family saves at least this share of its length.
SAVED_SHARE = 0.3
# Differing words allowed for each ten words of a template.
ALLOWED_IN_TEN = 1

_EDGES = ".,;:()\"'*#$%&!|<>"
_YEARS = re.compile(r"(19|20)\d\d([-–](19|20)?\d\d)?")
# The parts of a long template that name the licence and its version.
_NAMED = re.compile(r"\b(?:gnu|mozilla|apache) (?:[a-z]+ )*?license\b|\b(?:version|v) [0-9.]+")
# Short wordings by their first word, longest first.
Wordings = dict[str, list[tuple[list[str], str]]]


def _plain(parts: list[str]) -> list[str]:
    plain = [part.strip(_EDGES).lower().replace("licenc", "licens") for part in parts]
    return ["<year>" if _YEARS.fullmatch(part) else part for part in plain]


def _headers() -> list[tuple[str, str]]:
    return [
        (f"{short}-{version}{later}", wording.format(name=name, version=version.removesuffix(".0")))
        for short, name, versions in GNU
        for version in versions
        for later, wording in GNU_HEADERS
    ]


def _is_short(wording: str) -> bool:
    return len(wording.split()) * ALLOWED_IN_TEN < 10


def _spelled(version: str) -> list[str]:
    numbers = {version, version.removesuffix(".0")}
    return [form + number for number in sorted(numbers) for form in ("", "v", "v. ", "version ")]


def _names() -> list[tuple[str, str]]:
    """(licence, name) for the usual names of every licence."""
    found = [(licence, name) for licence, names in UNVERSIONED for name in names]
    families = [(short, (name,), versions) for short, name, versions in GNU]
    for short, full, versions in (*families, *VERSIONED):
        gnu = full[0].startswith("GNU")
        found += [(short, name) for name in full]
        for version in versions:
            names = [f"{name} {v}" for name in (*full, short, *[f"GNU {short}"] * gnu) for v in _spelled(version)]
            names += [f"{short}{sign}{v}" for sign in ("-", "v", "-v") for v in (version, version.removesuffix(".0"))]
            found += [(f"{short}-{version}", name + end) for name in names for end in ("", " License")]
            if gnu:
                later = ("+", " or later", " or any later version", " or (at your option) any later version", "-or-later")
                found += [(f"{short}-{version}-or-later", name + end) for name in names for end in later]
                found += [(f"{short}-{version}", name + end) for name in names for end in (" only", "-only")]
    for conditions in COMMONS:
        codes = conditions.split("-")
        full = [joint.join(words) for words in product(*(CONDITIONS[c] for c in codes)) for joint in ("-", " ")]
        found += [(f"CC-{conditions}", f"Creative Commons {name} License") for name in full]
        for version in COMMONS_VERSIONS:
            names = [f"Creative Commons {name} {version}" for name in full]
            names += [f"{cc} {code} {version}" for cc in ("CC", "Creative Commons") for code in (conditions, " ".join(codes))]
            names += [f"CC-{conditions}-{version}", f"CC-{conditions} {version}"]
            ends = ("", " License", " International", " International License", " Unported", " Unported License")
            found += [(f"CC-{conditions}-{version}", name + end) for name in names for end in ends]
    return found


def _by_first_word(wordings: Iterable[tuple[str, str]]) -> Wordings:
    found: Wordings = {}
    for name, wording in dict.fromkeys(wordings):
        wanted = _plain(wording.split())
        found.setdefault(wanted[0], []).append((wanted, name))
    for same in found.values():
        same.sort(key=lambda w: -len(w[0]))
    return found


@dataclass
class Family:
    """Wordings of one licence in all its versions, and their compressor."""

    long: list[tuple[str, list[str], list[str]]]  # licence, words, naming parts
    short: Wordings
    names: Wordings
    compressor: zstandard.ZstdCompressor


def _joined(wordings: Iterable[tuple[str, str]]) -> list[str]:
    return [" ".join(_plain(wording.split())) for _, wording in wordings]


@cache
def _leads() -> Wordings:
    return _by_first_word(("", f"{given} under {terms}") for given in GIVEN for terms in TERMS)


def families() -> list[Family]:
    """All licence families: licences whose names agree up to the first hyphen."""
    names = _names()
    whole = [*TEMPLATES, *_headers()]
    whole += [(name, f"{given} under {name}") for name in ("MIT", "ISC", "BSD") for given in GIVEN]
    whole += [(name, f"SPDX-License-Identifier: {written}") for name, written in names if " " not in written]
    whole += [(name, f"SPDX-License-Identifier: {name}") for name, _ in UNVERSIONED]
    leads = [("", f"{given} under {terms}") for given in GIVEN for terms in TERMS]
    settings = zstandard.ZstdCompressionParameters(**SETTINGS)
    made = []
    for family in dict.fromkeys(name.split("-")[0] for name, _ in (*whole, *names)):
        own = [w for w in dict.fromkeys(whole) if w[0].split("-")[0] == family]
        named = [n for n in names if n[0].split("-")[0] == family]
        plain = [(name, _plain(wording.split())) for name, wording in own if not _is_short(wording)]
        raw = "\n".join(dict.fromkeys(_joined([*(leads if named else ()), *named, *own]))).encode()
        dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        made.append(
            Family(
                long=[(name, wanted, _NAMED.findall(" ".join(wanted))) for name, wanted in plain],
                short=_by_first_word(w for w in own if _is_short(w[1])),
                names=_by_first_word(named),
                compressor=zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings),
            )
        )
    return made


def _short_notice(family: Family, parts: list[str], at: int) -> tuple[int, str] | None:
    """Number of words and licence of the family's longest short notice that starts at a word."""
    fits = lambda table, start: (
        (len(wanted), name)
        for wanted, name in (table.get(parts[start], ()) if start < len(parts) else ())
        if parts[start : start + len(wanted)] == wanted
    )
    found = [next(fits(family.short, at), None)]
    for lead, _ in fits(_leads(), at):
        if named := next(fits(family.names, at + lead), None):
            found.append((lead + named[0], named[1]))
    return max((f for f in found if f), key=lambda f: f[0], default=None)


def _compare(wanted: list[str], block: list[str]) -> tuple[int, int, int]:
    """(differing words, first, last) of the template's best place in the block, both inclusive."""
    same = [m for m in SequenceMatcher(None, wanted, block, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return len(wanted), 0, 0
    first, last = same[0].b, same[-1].b + same[-1].size - 1
    matched = sum(m.size for m in same)
    return len(wanted) - matched + (last - first + 1 - matched), first, last


def _confirm(family: Family, block: list[str], cue: int, saved: int) -> tuple[int, int, str, int, int] | None:
    """(differing words, length below zero, licence, first, last) of the family's best wording over the cue."""
    found = []
    for at in range(cue + 1):
        short = _short_notice(family, block, at)
        if short and at + short[0] > cue:
            found.append((0, -short[0], short[1], at, at + short[0] - 1))
    for name, wanted, named in family.long:
        if saved < SAVED_SHARE * len(" ".join(wanted)):
            continue
        near = block[: cue + len(wanted) + BEFORE]
        differing, first, last = _compare(wanted, near)
        held = " ".join(near[first : last + 1]) + " "
        if (
            10 * differing <= ALLOWED_IN_TEN * len(wanted)
            and first <= cue <= last
            and all(f"{part} " in held for part in named)
        ):
            found.append((differing, -len(wanted), name, first, last))
    return min(found, default=None)


def find_notices(text: str | None, known: list[Family] | None = None) -> list[dict]:
    """Notices of a text in order: licence, start and end in code points, saving, differences.

    A notice that reserves all rights has the licence ``All-Rights-Reserved``, a copyright line
    ``Copyright``; the latter ends with the year, before the holder. A licence named without its
    version is given without one. ``known`` may hold the ``families``, so that many texts share them.
    """
    low = (text or "").lower().replace("licenc", "licens")
    if not any(hint in low for hint in HINTS):
        return []
    known = families() if known is None else known
    places = [m.span() for m in re.finditer(r"\S+", text)]
    parts = _plain([text[a:b] for a, b in places])
    plain = zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters(**SETTINGS))
    found, done = [], 0
    for at, part in enumerate(parts):
        is_cue = any(cue in part for cue in CUES) or (part in GIVEN and parts[at + 1 : at + 2] == ["under"])
        if at < done or not is_cue:
            continue
        begin = max(done, at - BEFORE)
        block = parts[begin : at + AFTER]
        raw = " ".join(block).encode() + PADDING
        before = len(plain.compress(raw))
        savings = [before - len(family.compressor.compress(raw)) for family in known]
        for k in sorted(range(len(known)), key=lambda k: -savings[k]):
            if savings[k] <= 0:
                break
            if best := _confirm(known[k], block, at - begin, savings[k]):
                differing, _, name, first, last = best
                done = begin + last + 1
                found.append(
                    {
                        "license": name,
                        "start": places[begin + first][0],
                        "end": places[begin + last][1],
                        "saving": savings[k] / before,
                        "differences": differing,
                    }
                )
                break
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct(
            [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saving", pa.float64()), ("differences", pa.int64())]
        )
    )
    known = families()
    for batch in batches:
        notices = [find_notices(text.as_py(), known) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(notices, kind)], names=["id", "notices"])


def scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``notices``, an array of (``license``, ``start``, ``end``,
    ``saving``, ``differences``).

    ``start`` and ``end`` count code points; ``saving`` is the share of the block's compressed
    size that the licence's wordings save. A null text counts as empty and has no notices; an empty table gives an empty
    result.
    """
    return (
        docs.select(F.col(id_column).cast("long"), F.col(text).cast("string"))
        .mapInArrow(
            _scan,
            "id long, notices array<struct<license:string,start:long,end:long,saving:double,differences:long>>",
        )
        .withColumnRenamed("id", id_column)
    )
