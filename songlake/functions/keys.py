"""Join keys that cannot be hot.

A lookup join on a key that is often missing ('' or NULL) sends every such
row to one shuffle partition, although none of them can match.  Giving those
rows a distinct never-matching key instead spreads them evenly; the lookup
side never holds such a key, so results do not change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the stand-in keys; lookup keys are filtered to usable values,
# which never start with a NUL character.
_NO_MATCH = "\u0000"


def usable(c: Column) -> Column:
    """True for a key that can match: neither NULL nor ''.

    Written as plain comparisons (NULL counts as false in a filter or a
    ``when``) so that Parquet scans receive it as pushed filters.
    """
    return c.isNotNull() & (c != "")


def no_match_key(spread_by: list[Column]) -> Column:
    """A stand-in key that matches nothing, spread by a hash of ``spread_by``."""
    return F.concat(F.lit(_NO_MATCH), F.xxhash64(*spread_by).cast("string"))


def match_key(c: Column, spread_by: list[Column]) -> Column:
    """``c`` where usable, else a stand-in key that matches nothing."""
    return F.when(usable(c), c).otherwise(no_match_key(spread_by))
