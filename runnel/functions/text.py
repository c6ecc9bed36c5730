"""Text expressions for message payloads.

Message bodies travel as bytes. They are turned into text at the edge with
UTF-8 decoding that never fails: each malformed sequence becomes U+FFFD,
the same rule Python's ``bytes.decode('utf-8', 'replace')`` applies.
Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of every rendered pattern match: the states of the match follow it,
# joined with ':'.
STATES_PREFIX = "Evaluated these states "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Binary -> string, replacing each malformed UTF-8 sequence by U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def valid_utf8(c: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8 as they stand; null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def upper_text(c: str | Column) -> Column:
    """Full, locale-independent Unicode upper-casing of the whole string.

    Spark maps case with ICU's root locale, so one character may become
    several (``ß`` -> ``SS``, the ``fi`` ligature -> ``FI``); null stays null.
    """
    return F.upper(_col(c))


def first_char(c: str | Column) -> Column:
    """First code point as a one-character string ('' for '', null for null)."""
    return F.substring(_col(c), 1, 1)


def render_states(states: str | Column, prefix: str = STATES_PREFIX) -> Column:
    """Render an array of states as one message: prefix + states joined by ':'."""
    return F.concat(F.lit(prefix), F.array_join(_col(states), ":"))
