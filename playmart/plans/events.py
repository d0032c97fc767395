"""The cleaned event log and the play views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import user_id_int
from playmart.functions.time import epoch_to_timestamp
from playmart.operators.matching import exact_song_keys, match_first
from playmart.operators.relational import dedup_by_key, filter_plays
from playmart.plans.sql_common import CLEAN_EVENTS_CTE
from playmart.sources import tables

# The order of a user's events: time, then the app's session and position.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


POSITION = ["sessionId", "itemInSession"]
ALWAYS = [*POSITION, "ts", "file_path"]
PLAY_COLUMNS = ["page"]
MATCH_COLUMNS = ["page", "song", "artist", "length"]


def clean_events(log: DataFrame, columns=None) -> DataFrame:
    """One row per (sessionId, itemInSession): the earliest delivery of that position.

    Repeated lines and retried events (same position, a few milliseconds later)
    collapse to the row with the smallest ts, then the smallest file_path.
    ``columns`` names the other columns a caller needs; only those (and the
    position, ts and file_path) are read from the files. Rows that tie on time
    and file are identical repeats in practice; if not, the tie goes to the row
    with the smallest needed values, nulls last.
    """
    if columns is not None:
        keep = set(columns) | set(ALWAYS)
        log = log.select(*[c for c in log.columns if c in keep])
    return dedup_by_key(log, POSITION, ["ts", "file_path"])


def clean_event_log(spark: SparkSession, root: str, columns=None, clean: DataFrame | None = None) -> DataFrame:
    """Deduplicated event log: all of the log's columns, or the listed ones.

    ``clean`` is an already cleaned log (see ``write_clean_event_log``); when given
    it is read instead of deduplicating the raw log again.
    """
    if clean is not None:
        keep = None if columns is None else set(columns) | set(ALWAYS)
        return clean.select(*[c for c in clean.columns if c != EVENT_DATE and (keep is None or c in keep)])
    return clean_events(tables.activity_log(spark, root), columns)


EVENT_DATE = "event_date"


def write_clean_event_log(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the cleaned log once, partitioned by UTC event date, and return it read back.

    Reports given this DataFrame skip the per-report deduplication shuffle and
    read only their own columns (and, with a date filter, only their dates).
    """
    from playmart.functions.time import utc_date
    from playmart.operators.sinks import write_partitioned
    clean = clean_event_log(spark, root).withColumn(EVENT_DATE, utc_date("ts"))
    write_partitioned(clean, path, [EVENT_DATE], spread=["sessionId", "itemInSession"])
    return spark.read.schema(clean.schema).parquet(path)


def clean_plays(spark: SparkSession, root: str, columns=None, clean: DataFrame | None = None) -> DataFrame:
    """Cleaned events that are plays (the dedup runs before the page filter)."""
    cols = None if columns is None else [*columns, *PLAY_COLUMNS]
    return filter_plays(clean_event_log(spark, root, cols, clean))


def with_user(df: DataFrame) -> DataFrame:
    """Keep events with a non-empty userId and add ``user_id`` as int."""
    return df.where(F.col("userId") != "").withColumn("user_id", user_id_int("userId"))


def matched_plays(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Plays with song_id and artist_id from the exact catalog match (nulls if none)."""
    return match_first(plays, exact_song_keys(records))


def clean_matched_plays(spark: SparkSession, root: str, columns=None, clean: DataFrame | None = None) -> DataFrame:
    """Cleaned plays that matched a catalog song exactly."""
    plays = clean_plays(spark, root, None if columns is None else [*columns, *MATCH_COLUMNS], clean)
    return matched_plays(plays, tables.song_records(spark, root)).where(F.col("song_id").isNotNull())


def ts_millis(c: str = "ts"):
    return epoch_to_timestamp(c)


# Reference SQL (DuckDB) for the cleaned log.
CLEAN_EVENT_LOG_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM clean"
