"""Tolerant number parsing for text exports.

Exports may hold years and amounts as text, sometimes with a decimal part (``'2020.0'``). Under
ANSI mode a plain cast raises on such text; these parse through a decimal instead and give null
for anything that is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(text: Column) -> Column:
    """Text to int: whole numbers, also written with a zero decimal part; else null."""
    number = text.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.try_cast("int"))


def parse_long(text: Column) -> Column:
    number = text.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    return text.try_cast("double")
