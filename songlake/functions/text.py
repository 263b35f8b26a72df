"""Text helpers: byte-width cuts and plain report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_utf8(col: Column, width: int) -> Column:
    """Cut a string to at most ``width`` UTF-8 bytes.

    A cut never splits a character: a partial trailing character is dropped.
    Strings that already fit are returned as they are.
    """
    raw = F.substring(F.encode(col, "UTF-8"), 1, width)
    # A UTF-8 character has at most 4 bytes, so dropping at most 3 trailing
    # bytes always reaches a character boundary.
    candidates = []
    for drop in range(4):
        piece = F.substring(raw, 1, width - drop).cast("string")
        candidates.append(F.when(F.is_valid_utf8(piece), piece))
    return F.when(F.octet_length(col) <= width, col).otherwise(F.coalesce(*candidates))


def cut_utf8_elements(col: Column, width: int) -> Column:
    """Apply :func:`cut_utf8` to every element of a string array."""
    return F.transform(col, lambda x: cut_utf8(x, width))


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def bracket_line(*cols: Column) -> Column:
    """``[a,b,c]`` with NULL written as ``null`` and no quoting."""
    return F.concat(F.lit("["), F.concat_ws(",", *[_text(c) for c in cols]), F.lit("]"))


def pair_line(first: Column, second: Column) -> Column:
    """``(a,b)`` with NULL written as ``null`` and no quoting."""
    return F.concat(F.lit("("), _text(first), F.lit(","), _text(second), F.lit(")"))
