"""Text expressions: title words, topic tokens and clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation and the control characters U+0000-U+001F and U+007F (Java's \p{Punct} and
# \p{Cntrl} are both ASCII-only). Title words delete them rather than replace them.
PUNCTUATION_AND_CONTROLS = r"[\p{Punct}\p{Cntrl}]"

# A topic token is a maximal run of letters and digits (any script), or one other character that is
# not white space, so "&", "," and "." stand alone.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s\p{Z}]"


def strip_punctuation(text: Column) -> Column:
    return F.regexp_replace(text, PUNCTUATION_AND_CONTROLS, "")


def title_words(title: Column) -> Column:
    """Lower-case, delete ASCII punctuation and controls, split on the space character.

    Empty pieces are kept; callers drop them.
    """
    return F.split(strip_punctuation(F.lower(title)), " ")


def topic_tokens(topic: Column) -> Column:
    return F.regexp_extract_all(topic, F.lit(TOKEN_PATTERN), 0)


def is_blank(text: Column) -> Column:
    """Null, empty or white space only."""
    return text.isNull() | text.rlike(r"^[\s\p{Z}]*$")


def as_of_date(as_of) -> Column:
    """A date literal, or today's date when ``as_of`` is None."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def as_of_time(as_of) -> Column:
    """A zone-less timestamp literal, or the current local time when ``as_of`` is None."""
    return F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
