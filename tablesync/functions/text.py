"""Column expressions for text rules: blank lines, code-point lengths and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE_EDGES = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True for the empty string and for text made only of white space (Unicode white space,
    so a no-break space counts too)."""
    return _col(text).rlike(r"(?U)^\s*$")


def code_points(text: str | Column) -> Column:
    """Length in Unicode code points (not bytes, not UTF-16 units)."""
    return F.char_length(_col(text))


def longer_than(text: str | Column, limit: int) -> Column:
    """True when the text holds more than ``limit`` code points; null text passes."""
    return F.coalesce(code_points(text) > limit, F.lit(False))


def strict_bigint(text: str | Column) -> Column:
    """The number an optionally signed run of decimal digits writes, after trimming ASCII
    white space; null for anything else or for values outside the signed 64-bit range."""
    trimmed = F.regexp_replace(_col(text), _ASCII_SPACE_EDGES, "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
