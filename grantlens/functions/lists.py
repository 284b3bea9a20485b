"""Packed label lists and the research-field taxonomy.

A list cell holds labels joined by ``"; "``, but dirty exports also use ``";"`` or ``" ;  "`` and
end in a separator. Parsing splits on ``;``, trims spaces at both ends of each piece and drops
empty pieces. Case, inner spaces and repeated labels are kept. A cell with no labels is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_labels(cell: Column | str) -> Column:
    """``array<string>`` of the labels of a packed list cell, or null when it has none."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    labels = F.filter(F.transform(F.split(cell, ";"), lambda piece: F.trim(piece)), lambda x: x != "")
    return F.when(cell.rlike("[^; ]"), labels)


def split_on(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty pieces (the separator is not a pattern)."""
    return F.split(text, _quote(separator))


def tokenize(text: Column, delimiters: str = ' ",()*') -> Column:
    """Split on any one of ``delimiters`` and drop empty pieces."""
    cls = "".join(_quote(ch) for ch in delimiters)
    return F.array_remove(F.split(text, f"[{cls}]"), "")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


# Taxonomy levels of a research-field label: a 2-digit division ("40 ...") or a 4-digit group
# ("4001 ..."). The report form needs the digits followed by a space; the graph form only needs
# them not to be followed by a letter, digit or underscore.
def is_level(label: Column, digits: int) -> Column:
    return label.rlike(f"^[0-9]{{{digits}}} ")


def is_level_word(label: Column, digits: int) -> Column:
    return label.rlike(f"^[0-9]{{{digits}}}(?![\\p{{L}}\\p{{N}}_])")


def has_code(label: Column, codes) -> Column:
    """The label is a 4-digit group whose code is one of ``codes``."""
    alternatives = "|".join(str(c) for c in codes)
    return label.rlike(f"^({alternatives}) ")
