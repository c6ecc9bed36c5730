"""Splitting text into words, with Spark functions and in Python workers.

Letters A-Z are lower-cased, all other characters stay as they are. A word is
a run of digits, ASCII letters and characters beyond ASCII.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything between two words.
GAP_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_IS_WORD = set(string.digits.encode() + string.ascii_lowercase.encode()) | set(range(0x80, 0x100))
_LOWERED = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: Maps each UTF-8 byte to its lower-case form and each byte between words to a space.
WORD_BYTES = bytes(b if b in _IS_WORD else 0x20 for b in _LOWERED)
#: Only lower-cases; for words that white space alone separates.
LOWER_BYTES = _LOWERED


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same, faster, where a text is all ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: Column) -> Column:
    """The words of a text as an array; null counts as an empty text."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), GAP_PATTERN), lambda w: w != "")
