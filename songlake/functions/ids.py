"""Foreign-id parsing.

Source entities carry ids of other catalogues as ``space:kind:value``
strings, for example ``7digital:track:42`` or
``musicbrainz:artist:<uuid>``.  The value is the third ``:``-separated token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"^[+-]?[0-9]+$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def foreign_id_token(col: Column | str, k: int = 3) -> Column:
    """The k-th ``:``-separated token, NULL when the value is NULL or shorter."""
    c = _col(col)
    return F.when(F.size(F.split(c, ":", -1)) >= k, F.split_part(c, F.lit(":"), F.lit(k)))


def parse_int32(col: Column | str) -> Column:
    """A decimal integer that fits in 32 bits, else NULL (never raises)."""
    c = _col(col)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))


def in_space(col: Column | str, space: str) -> Column:
    """True when the first token is exactly ``space``."""
    return F.split_part(_col(col), F.lit(":"), F.lit(1)) == F.lit(space)


def foreign_id_int(col: Column | str, space: str | None = None, missing: int = -1) -> Column:
    """The numeric value of a foreign id, or ``missing``.

    When ``space`` is given the first token must equal it exactly.
    """
    c = _col(col)
    value = parse_int32(foreign_id_token(c, 3))
    if space is not None:
        value = F.when(in_space(c, space), value)
    return F.coalesce(value, F.lit(missing)).cast("int")


def foreign_id_text(col: Column | str, missing: str = "") -> Column:
    """The third token as text, ``missing`` when the value has no third token."""
    return F.coalesce(foreign_id_token(col, 3), F.lit(missing))
