"""Lookup tables keyed for single-question reads, built from the daily CSV export.

Each table has a partition key (the question's equality columns) and a clustering
key (the order of its answer). Rows are reduced to one per full key with a
grouped aggregate first, so a hit song or a long session is combined on each
executor before its rows meet; only then are rows range-partitioned and sorted
by the full key, which is what a keyed reader expects.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.sql_common import CSV_EVENTS_CTE
from playmart.plans.staging import parse_csv_events
from playmart.sources import tables

EXTRACT_COLUMNS = ["artist", "first_name", "gender", "item_in_session", "last_name", "length",
                   "level", "location", "session_id", "song", "user_id"]
LINE_ORDER = ["source_file", "line_no"]


def extract_plays(lines: DataFrame) -> DataFrame:
    """Parsed CSV lines that have an artist, reduced to the lookup fields plus the line's origin."""
    events = parse_csv_events(lines)[0]
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != "")).select(
        *EXTRACT_COLUMNS, *LINE_ORDER)


def play_extract(spark: SparkSession, root: str) -> DataFrame:
    """Plays from the daily CSV export with the eleven fields the lookup tables need."""
    return extract_plays(tables.csv_event_lines(spark, root))


def keyed_rows(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the values of the last row in ``order`` (a later row replaces an earlier one)."""
    okey = F.struct(*[F.col(c) for c in order])
    v = F.struct(*[F.col(c) for c in values])
    return (df.groupBy(*keys).agg(F.max_by(v, okey).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in values]))


def lay_out(df: DataFrame, partition_key: Sequence[str], clustering: Sequence[str],
            tasks: int | None = None) -> DataFrame:
    """Lay rows out in full-key order: each task holds a contiguous key range, sorted.

    Range partitioning on (partition key, clustering key) keeps a partition key's
    rows together and in answer order, and splits one very large partition key
    over several tasks instead of giving it one task. Written files then carry
    tight min/max statistics, so a lookup reads only the files and row groups
    whose range holds its key.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_key, *clustering]
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def session_rows(extract: DataFrame) -> DataFrame:
    """plays_by_session rows, one per key, before layout."""
    rows = extract.where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())
    t = keyed_rows(rows, ["session_id", "item_in_session"],
                   ["artist", "song", "length", "first_name", "last_name"], LINE_ORDER)
    return t.select("session_id", "item_in_session", "artist", F.col("song").alias("song_title"),
                    F.col("length").cast("float").alias("song_length"), "first_name", "last_name")


def session_table(extract: DataFrame) -> DataFrame:
    return lay_out(session_rows(extract), ["session_id"], ["item_in_session"])


def user_session_rows(extract: DataFrame) -> DataFrame:
    """plays_by_user_session rows, one per key, before layout."""
    rows = extract.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                         & F.col("item_in_session").isNotNull())
    t = keyed_rows(rows, ["user_id", "session_id", "item_in_session"],
                   ["artist", "song", "first_name", "last_name"], LINE_ORDER)
    return t.select("user_id", "session_id", "item_in_session", "artist", F.col("song").alias("song_title"),
                    "first_name", "last_name")


def user_session_table(extract: DataFrame) -> DataFrame:
    return lay_out(user_session_rows(extract), ["user_id", "session_id"], ["item_in_session"])


def song_rows(extract: DataFrame) -> DataFrame:
    """listeners_by_song rows, one per key, before layout."""
    rows = extract.where(F.col("song").isNotNull() & F.col("user_id").isNotNull())
    return keyed_rows(rows.withColumnRenamed("song", "song_title"), ["song_title", "user_id"],
                      ["first_name", "last_name"], LINE_ORDER)


def song_table(extract: DataFrame) -> DataFrame:
    return lay_out(song_rows(extract), ["song_title"], ["user_id"])


def plays_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Plays keyed by session, then position in session."""
    return session_table(play_extract(spark, root))


def plays_by_user_session(spark: SparkSession, root: str) -> DataFrame:
    """Plays keyed by (user, session), then position."""
    return user_session_table(play_extract(spark, root))


def listeners_by_song(spark: SparkSession, root: str) -> DataFrame:
    """Listeners keyed by song title, then user id."""
    return song_table(play_extract(spark, root))


# ---------------------------------------------------------------- point lookups

def song_at(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """Artist, title and length at one session position: at most one row."""
    return (table.where((F.col("session_id") == session_id) & (F.col("item_in_session") == item))
            .select("artist", "song_title", "song_length"))


def session_songs(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """A user's plays in one session, in play order."""
    return (table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
            .select("item_in_session", "artist", "song_title", "first_name", "last_name")
            .orderBy("item_in_session"))


def title_listeners(table: DataFrame, title: str) -> DataFrame:
    """Everyone who listened to a title, in user id order."""
    return (table.where(F.col("song_title") == title)
            .select("user_id", "first_name", "last_name", "song_title").orderBy("user_id"))


def song_at_position(spark: SparkSession, root: str, session_id: int | None = None,
                     item: int | None = None) -> DataFrame:
    """The song at one session position; by default the smallest session's first position."""
    table = plays_by_session(spark, root)
    if session_id is not None and item is not None:
        return song_at(table, session_id, item)
    s = table.agg(F.min("session_id").alias("_s")) if session_id is None else \
        table.sparkSession.range(1).select(F.lit(session_id).cast("bigint").alias("_s"))
    in_s = table.join(F.broadcast(s), table["session_id"] == s["_s"])
    key = in_s.agg(F.first("_s").alias("_s"), F.min("item_in_session").alias("_i")) if item is None else \
        s.withColumn("_i", F.lit(item))
    hit = table.join(F.broadcast(key), (table["session_id"] == key["_s"]) & (table["item_in_session"] == key["_i"]))
    return hit.select("artist", "song_title", "song_length")


def session_playlist(spark: SparkSession, root: str, user_id: int = 1,
                     session_id: int | None = None) -> DataFrame:
    """One user's plays in one session; by default the user's smallest session."""
    table = plays_by_user_session(spark, root)
    if session_id is not None:
        return session_songs(table, user_id, session_id)
    mine = table.where(F.col("user_id") == user_id)
    key = mine.agg(F.min("session_id").alias("_s"))
    return (mine.join(F.broadcast(key), mine["session_id"] == key["_s"])
            .select("item_in_session", "artist", "song_title", "first_name", "last_name")
            .orderBy("item_in_session"))


def song_listeners(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Listeners of one title; by default the title with the most listeners (ties: smallest)."""
    table = listeners_by_song(spark, root)
    if title is not None:
        return title_listeners(table, title)
    top = (table.groupBy("song_title").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("song_title").asc()).limit(1)
           .select(F.col("song_title").alias("_t")))
    return (table.join(F.broadcast(top), table["song_title"] == top["_t"])
            .select("user_id", "first_name", "last_name", "song_title").orderBy("user_id"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["play_extract", "plays_by_session", "plays_by_user_session", "listeners_by_song",
                         "song_at_position", "session_playlist", "song_listeners"]

PLAY_EXTRACT_SQL = f"""
WITH {CSV_EVENTS_CTE}
SELECT * FROM extract"""

_BY_SESSION = """
by_session AS (
  SELECT session_id, item_in_session,
         arg_max({'a': artist, 's': song, 'l': length, 'f': first_name, 'n': last_name},
                 (source_file, line_no)) AS v
  FROM extract WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
  GROUP BY session_id, item_in_session),
pbs AS (
  SELECT session_id, item_in_session, v.a AS artist, v.s AS song_title, CAST(v.l AS FLOAT) AS song_length,
         v.f AS first_name, v.n AS last_name FROM by_session)"""

_BY_USER = """
by_user AS (
  SELECT user_id, session_id, item_in_session,
         arg_max({'a': artist, 's': song, 'f': first_name, 'n': last_name}, (source_file, line_no)) AS v
  FROM extract WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
  GROUP BY user_id, session_id, item_in_session),
pbu AS (
  SELECT user_id, session_id, item_in_session, v.a AS artist, v.s AS song_title, v.f AS first_name,
         v.n AS last_name FROM by_user)"""

_BY_SONG = """
lbs AS (
  SELECT song AS song_title, user_id, arg_max({'f': first_name, 'n': last_name}, (source_file, line_no)) AS v
  FROM extract WHERE song IS NOT NULL AND user_id IS NOT NULL GROUP BY song, user_id)"""

PLAYS_BY_SESSION_SQL = f"WITH {CSV_EVENTS_CTE}, {_BY_SESSION} SELECT * FROM pbs"

PLAYS_BY_USER_SESSION_SQL = f"WITH {CSV_EVENTS_CTE}, {_BY_USER} SELECT * FROM pbu"

LISTENERS_BY_SONG_SQL = f"""WITH {CSV_EVENTS_CTE}, {_BY_SONG}
SELECT song_title, user_id, v.f AS first_name, v.n AS last_name FROM lbs"""

SONG_AT_POSITION_SQL = f"""WITH {CSV_EVENTS_CTE}, {_BY_SESSION},
k AS (SELECT min(session_id) AS s FROM pbs),
i AS (SELECT min(item_in_session) AS i FROM pbs, k WHERE session_id = k.s)
SELECT artist, song_title, song_length FROM pbs, k, i WHERE session_id = k.s AND item_in_session = i.i"""

SESSION_PLAYLIST_SQL = f"""WITH {CSV_EVENTS_CTE}, {_BY_USER},
k AS (SELECT min(session_id) AS s FROM pbu WHERE user_id = 1)
SELECT item_in_session, artist, song_title, first_name, last_name FROM pbu, k
WHERE user_id = 1 AND session_id = k.s"""

SONG_LISTENERS_SQL = f"""WITH {CSV_EVENTS_CTE}, {_BY_SONG},
t AS (SELECT song_title FROM lbs GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT user_id, v.f AS first_name, v.n AS last_name, song_title FROM lbs WHERE song_title = (SELECT song_title FROM t)"""
