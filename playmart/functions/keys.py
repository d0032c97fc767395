"""Key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_id(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id and the start time as text, with no separator.

    Null when either part is null (``concat`` propagates nulls, unlike ``concat_ws``).
    The timestamp is cast, not formatted, so no zone rule can shift it.
    """
    s = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(s.cast("string"), t.cast("string")))


def unique_id() -> Column:
    """A unique 64-bit id with gaps (partition index in the high bits).

    Stable only while the input partitioning is; prefer a key derived from the
    row's own columns when a recomputed task must reproduce the same ids.
    """
    return F.monotonically_increasing_id()
