"""Epoch and calendar expressions.

All times are epoch milliseconds in UTC. Arithmetic starts from a zone-less epoch
(``TIMESTAMP_NTZ``), so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# English weekday names, indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a zone-less timestamp that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def floor_div(x, d: int) -> Column:
    """Integer division rounding toward minus infinity."""
    x = _col(x)
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def epoch_to_second(ms) -> Column:
    """Epoch milliseconds to a zone-less timestamp truncated to the whole second."""
    return F.timestamp_add("SECOND", floor_div(ms, 1000), F.expr(_EPOCH))


def epoch_seconds_text(ms) -> Column:
    """Whole epoch seconds as text."""
    return floor_div(ms, 1000).cast("string")


def epoch_datetime_text(ms, tz: str = "UTC") -> Column:
    """Local date-time text in zone ``tz``: six fraction digits, or none on a whole second."""
    utc = epoch_to_timestamp(ms)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    text = local.cast("string")
    # A zone-less cast to text never shifts inside a daylight-saving gap.
    return F.when(F.pmod(_col(ms), F.lit(1000)) == 0, F.substring(text, 1, 19)).otherwise(
        F.rpad(F.substring(text, 1, 23), 26, "0"))


def utc_date(ms) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_to_timestamp(ms))


def hour_start(ms) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a zone-less timestamp."""
    return epoch_to_timestamp(floor_div(ms, MS_PER_HOUR) * F.lit(MS_PER_HOUR))


def week_monday(d) -> Column:
    """The Monday starting the ISO week of a date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp."""
    ts = _col(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


def weekday(ts, style: str) -> Column:
    """Weekday of a timestamp: ``name`` (Monday..Sunday), ``monday0`` or ``sunday0``."""
    ts = _col(ts)
    if style == "name":
        return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(ts))
    if style == "monday0":
        return F.weekday(ts)
    if style == "sunday0":
        return F.dayofweek(ts) - 1
    if style == "iso":
        return F.weekday(ts) + 1
    raise ValueError(f"unknown weekday style {style!r}")


def whole_decimal(x) -> Column:
    """Round to a whole number, halves away from zero, as decimal(18,0)."""
    return _col(x).cast("decimal(18,0)")
