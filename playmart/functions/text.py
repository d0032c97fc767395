"""Text expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_int(c="userId") -> Column:
    """A decimal user id text as int; '' and anything that is not a number become null."""
    return F.nullif(_col(c), F.lit("")).try_cast("int")


def non_empty(c) -> Column:
    """True where a text value is present and not ''."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def strip_ws(c) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def fold(c) -> Column:
    """Normalised text for comparison: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def fits_bytes(columns, limit: int) -> Column:
    """True where every listed text column is null or at most ``limit`` bytes in UTF-8."""
    conds = [F.coalesce(F.octet_length(_col(c)) <= limit, F.lit(True)) for c in columns]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def first_over_limit(columns, limit: int) -> Column:
    """Name of the first listed column longer than ``limit`` bytes, else null."""
    out = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        out = F.when(F.octet_length(_col(c)) > limit, F.lit(c)).otherwise(out)
    return out
