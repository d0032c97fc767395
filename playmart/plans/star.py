"""Star schema tables: songs, artists, users, time and the songplays fact.

Four load styles build the same schema with different rules:
  first-wins   one row per key from the earliest record, exact matching (``*_first``,
               ``dim_users_latest_level``, ``dim_time_millis``, ``fact_plays_upsert``)
  distinct     distinct staged rows, rounded-duration matching (``*_distinct``,
               ``dim_time_seconds``, ``fact_plays_warehouse``)
  checked      as distinct, with hashed fact ids and time built from the fact
               (``fact_plays_checked``, ``dim_time_checked``)
  lake         title matching and one play per timestamp (``fact_plays_lake``,
               ``dim_users_lake``, ``dim_time_lake``)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.keys import hash_id
from playmart.functions.text import user_id_int
from playmart.functions.time import (calendar_parts, epoch_to_second, epoch_to_timestamp,
                                     floor_div, weekday)
from playmart.operators.matching import (exact_song_keys, first_artists, first_per_title,
                                         first_songs, match_all, match_first, match_title)
from playmart.operators.relational import dedup_by_key, filter_plays
from playmart.operators.scan import sequence_id
from playmart.plans.events import EVENT_ORDER
from playmart.plans.sql_common import EXACT_KEYS_CTE, ms_ts, sec_ts, staged_ctes
from playmart.plans.staging import DEFAULT_TEXT_LIMIT, stage_events, stage_songs
from playmart.sources import tables

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


# ---------------------------------------------------------------- songs and artists

def songs_first(records: DataFrame) -> DataFrame:
    return first_songs(records).select("song_id", "title", "artist_id", "year", "duration")


def artists_first(records: DataFrame) -> DataFrame:
    return first_artists(records).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def songs_distinct(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists_distinct(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")
    ).distinct()


def dim_songs_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per song_id from its first catalog record."""
    return songs_first(tables.song_records(spark, root))


def dim_artists_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per artist_id from the first catalog record naming it."""
    return artists_first(tables.song_records(spark, root))


def dim_songs_distinct(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Distinct staged song rows with whole-number durations."""
    return songs_distinct(stage_songs(tables.song_records(spark, root), limit)[0])


def dim_artists_distinct(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Distinct staged artist rows with whole-number coordinates."""
    return artists_distinct(stage_songs(tables.song_records(spark, root), limit)[0])


# ---------------------------------------------------------------- users

def _earliest(c: str):
    """The value of ``c`` on the user's earliest play; ties take the smallest value."""
    return F.min_by(F.col(c), F.struct(F.col("ts").isNull(), *[F.col(o) for o in EVENT_ORDER], F.col(c).isNull(),
                                       F.col(c))).alias(c)


def _latest(c: str):
    """The value of ``c`` on the user's latest play; ties take the smallest value."""
    return F.min_by(F.col(c), F.struct(F.col("ts").isNull(), *[-F.col(o) for o in EVENT_ORDER], F.col(c).isNull(),
                                       F.col(c))).alias(c)


def user_plays(log: DataFrame) -> DataFrame:
    return (filter_plays(log).where(F.col("userId") != "")
            .withColumn("user_id", user_id_int("userId"))
            .select("user_id", *EVENT_ORDER, F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level"))


def users_with_latest_play(log: DataFrame) -> DataFrame:
    """Names and gender from each user's first play, level and ``latest_play`` (its place in order) from the latest.

    A grouped aggregate with partial aggregation before the shuffle, so a heavy
    user's plays are combined on every executor first.
    """
    p = user_plays(log)
    return p.groupBy("user_id").agg(_earliest("first_name"), _earliest("last_name"), _earliest("gender"),
                                    _latest("level"), F.max(F.struct(*EVENT_ORDER)).alias("latest_play"))


def users_latest_level(log: DataFrame) -> DataFrame:
    """Names and gender from each user's first play, level from the latest."""
    return users_with_latest_play(log).drop("latest_play")


def users_lake(log: DataFrame) -> DataFrame:
    p = user_plays(log)
    return p.groupBy("user_id").agg(*[_earliest(c) for c in ["first_name", "last_name", "gender", "level"]])


def users_distinct(staged_events: DataFrame) -> DataFrame:
    return (filter_plays(staged_events).where(F.col("user_id").isNotNull())
            .select("user_id", "first_name", "last_name", "gender", "level").distinct())


def dim_users_latest_level(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: first play's names and gender, latest play's level."""
    return users_latest_level(tables.activity_log(spark, root))


def dim_users_lake(spark: SparkSession, root: str) -> DataFrame:
    """One row per user, every value from the earliest play."""
    return users_lake(tables.activity_log(spark, root))


def dim_users_distinct(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Distinct user rows among staged plays."""
    return users_distinct(stage_events(tables.activity_log(spark, root), limit)[0])


# ---------------------------------------------------------------- time

def time_rows(start_time, weekday_style: str | None) -> list:
    parts = calendar_parts(start_time)
    cols = [F.col("start_time")] + [v.alias(k) for k, v in parts.items()]
    if weekday_style:
        cols.append(weekday(F.col("start_time"), weekday_style).alias("weekday"))
    return cols


def time_millis(log: DataFrame, weekday_style: str | None = "name") -> DataFrame:
    """Distinct play milliseconds with calendar parts."""
    t = filter_plays(log).select(epoch_to_timestamp("ts").alias("start_time")).distinct()
    return t.select(*time_rows("start_time", weekday_style))


def time_seconds(staged_events: DataFrame) -> DataFrame:
    t = (filter_plays(staged_events).where(F.col("user_id").isNotNull())
         .select(epoch_to_second("ts").alias("start_time")).distinct())
    return t.select(*time_rows("start_time", "sunday0"))


def time_from_fact(fact: DataFrame) -> DataFrame:
    """One time row per fact row; month and weekday stored as text."""
    parts = calendar_parts(F.col("start_time"))
    return fact.select(
        "start_time", parts["hour"].alias("hour"), parts["day"].alias("day"),
        parts["week"].alias("week"), parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"), weekday(F.col("start_time"), "sunday0").cast("string").alias("weekday"))


def dim_time_millis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play milliseconds with calendar parts and the weekday's English name."""
    return time_millis(tables.activity_log(spark, root), "name")


def dim_time_lake(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play milliseconds with calendar parts, no weekday."""
    return time_millis(tables.activity_log(spark, root), None)


def dim_time_seconds(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Distinct play seconds with calendar parts, weekday numbered from Sunday as 0."""
    return time_seconds(stage_events(tables.activity_log(spark, root), limit)[0])


def dim_time_checked(spark: SparkSession, root: str) -> DataFrame:
    """Time rows built from the hashed-id fact, one per fact row."""
    return time_from_fact(fact_plays_checked(spark, root))


# ---------------------------------------------------------------- facts

def _matched_plays(log: DataFrame, keys: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fact columns but the id of every play, with its time in milliseconds, its position and the columns to ``keep``."""
    return match_first(filter_plays(log), keys).select(
        epoch_to_timestamp("ts").alias("start_time"), user_id_int("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "ts", "itemInSession", *keep)


def play_rows(log: DataFrame, keys: DataFrame) -> DataFrame:
    """One fact row per play, without its id."""
    return _matched_plays(log, keys).drop("ts", "itemInSession")


def plays_upsert(log: DataFrame, records: DataFrame | None = None, start_id: int = 1,
                 keys: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One fact row per play with exactly matched ids, numbered in time order from ``start_id``.

    The match keys come from the raw catalog, or from ``keys`` built from loaded dimensions.
    Columns of the log named in ``keep`` follow those of the fact.
    """
    rows = _matched_plays(log, keys if keys is not None else exact_song_keys(records), keep)
    order = [F.col(c).asc_nulls_last() for c in
             ["ts", "session_id", "itemInSession", "user_id", "level", "song_id", "location", "user_agent"]]
    numbered = sequence_id(rows, "songplay_id", order, start=start_id)
    return numbered.select(*FACT_COLUMNS, *keep)


def plays_rounded(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Staged plays left-joined to staged songs on title, artist and whole-number duration."""
    plays = filter_plays(staged_events).where(F.col("user_id").isNotNull())
    return match_all(plays, staged_songs)


def plays_warehouse(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Distinct fact rows, numbered from 0."""
    # Distinct catalog keys give the same distinct fact rows with a smaller join.
    catalog = staged_songs.select("title", "artist_name", "duration", "song_id", "artist_id").distinct()
    m = plays_rounded(staged_events, catalog)
    # The epoch second travels with start_time (it is a function of it) to bucket the ids.
    rows = m.select(
        epoch_to_second("ts").alias("start_time"), "user_id", "level", "song_id", "artist_id",
        F.col("session_id").cast("bigint").alias("session_id"), "location", "user_agent",
        floor_div("ts", 1000).alias("_sec")).distinct()
    order = ["start_time", "session_id", "user_id", "level", "song_id", "artist_id", "location", "user_agent"]
    numbered = sequence_id(rows, "songplay_id", order, start=0)
    return numbered.select(*FACT_COLUMNS, F.lit(None).cast("decimal(18,0)").alias("duration"))


def plays_checked(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every (play, matching song row) pair with an MD5 id of session and second."""
    m = plays_rounded(staged_events, staged_songs)
    st = epoch_to_second("ts")
    return m.select(
        hash_id(F.col("session_id"), st).alias("songplay_id"), st.alias("start_time"), "user_id",
        "level", "song_id", "artist_id", F.col("session_id").cast("bigint").alias("session_id"),
        "location", "user_agent")


def plays_lake(log: DataFrame, records: DataFrame) -> DataFrame:
    """Title-matched plays, one per timestamp, with the play's year and month.

    The fact's id is the play's epoch millisecond, unique because one row is
    kept per timestamp, and stable when a task is recomputed.
    """
    catalog = first_per_title(records)
    m = match_title(log.where(F.col("song").isNotNull()), catalog)
    one = dedup_by_key(m.select("ts", "sessionId", "itemInSession", "userId", "level", "song_id",
                                "artist_id", "location", "userAgent"),
                       ["ts"], ["sessionId", "itemInSession"])
    st = epoch_to_timestamp("ts")
    return one.select(
        F.col("ts").alias("songplay_id"), st.alias("start_time"), user_id_int("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), F.year(st).alias("year"), F.month(st).alias("month"))


def fact_plays_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per play with exact-match ids, numbered 1, 2, 3, ... in time order."""
    return plays_upsert(tables.activity_log(spark, root), tables.song_records(spark, root))


def fact_plays_warehouse(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Distinct rounded-match fact rows numbered from 0."""
    ev = stage_events(tables.activity_log(spark, root), limit)[0]
    so = stage_songs(tables.song_records(spark, root), limit)[0]
    return plays_warehouse(ev, so)


def fact_plays_checked(spark: SparkSession, root: str, limit: int = 256) -> DataFrame:
    """Rounded-match fact rows without deduplication, with hashed ids."""
    ev = stage_events(tables.activity_log(spark, root), limit)[0]
    so = stage_songs(tables.song_records(spark, root), limit)[0]
    return plays_checked(ev, so)


def fact_plays_lake(spark: SparkSession, root: str) -> DataFrame:
    """Title-matched plays, one per timestamp, with year and month for partitioning."""
    return plays_lake(tables.activity_log(spark, root), tables.song_records(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_SONGS_FIRST_SQL = f"""
WITH {EXACT_KEYS_CTE}
SELECT song_id, title, artist_id, year, duration FROM first_song"""

DIM_ARTISTS_FIRST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, record_no) AS rn
      FROM song_records) WHERE rn = 1"""

DIM_SONGS_DISTINCT_SQL = f"""
WITH {staged_ctes(255)}
SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs"""

DIM_ARTISTS_DISTINCT_SQL = f"""
WITH {staged_ctes(255)}
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM staged_songs"""

DIM_USERS_LATEST_LEVEL_SQL = """
WITH p AS (SELECT CAST(userId AS INTEGER) AS user_id, * FROM activity_log
           WHERE page = 'NextSong' AND userId <> '')
SELECT user_id,
       arg_min_null(firstName, (ts, sessionId, itemInSession, firstName IS NULL, firstName)) AS first_name,
       arg_min_null(lastName, (ts, sessionId, itemInSession, lastName IS NULL, lastName)) AS last_name,
       arg_min_null(gender, (ts, sessionId, itemInSession, gender IS NULL, gender)) AS gender,
       arg_min_null(level, (-ts, -sessionId, -itemInSession, level IS NULL, level)) AS level
FROM p GROUP BY user_id"""

DIM_USERS_LAKE_SQL = """
WITH p AS (SELECT CAST(userId AS INTEGER) AS user_id, * FROM activity_log
           WHERE page = 'NextSong' AND userId <> '')
SELECT user_id,
       arg_min_null(firstName, (ts, sessionId, itemInSession, firstName IS NULL, firstName)) AS first_name,
       arg_min_null(lastName, (ts, sessionId, itemInSession, lastName IS NULL, lastName)) AS last_name,
       arg_min_null(gender, (ts, sessionId, itemInSession, gender IS NULL, gender)) AS gender,
       arg_min_null(level, (ts, sessionId, itemInSession, level IS NULL, level)) AS level
FROM p GROUP BY user_id"""

DIM_USERS_DISTINCT_SQL = f"""
WITH {staged_ctes(255)}
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staged_events
WHERE page = 'NextSong' AND user_id IS NOT NULL"""

DIM_TIME_MILLIS_SQL = f"""
WITH t AS (SELECT DISTINCT {ms_ts('ts')} AS start_time FROM activity_log WHERE page = 'NextSong')
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, dayname(start_time) AS weekday FROM t"""

DIM_TIME_LAKE_SQL = f"""
WITH t AS (SELECT DISTINCT {ms_ts('ts')} AS start_time FROM activity_log WHERE page = 'NextSong')
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year FROM t"""

DIM_TIME_SECONDS_SQL = f"""
WITH {staged_ctes(255)},
t AS (SELECT DISTINCT {sec_ts('ts')} AS start_time FROM staged_events
      WHERE page = 'NextSong' AND user_id IS NOT NULL)
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, dayofweek(start_time) AS weekday FROM t"""

FACT_PLAYS_UPSERT_SQL = f"""
WITH {EXACT_KEYS_CTE},
p AS (SELECT * FROM activity_log WHERE page = 'NextSong')
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.userId, p.level, k.song_id,
                          p.location, p.userAgent) AS songplay_id,
       {ms_ts('p.ts')} AS start_time, TRY_CAST(nullif(p.userId, '') AS INTEGER) AS user_id, p.level,
       k.song_id, k.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN exact_keys k ON p.song = k.title AND p.artist = k.name AND p.length = k.duration"""

_ROUNDED_JOIN = """
FROM staged_events e LEFT JOIN staged_songs s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL"""

FACT_PLAYS_WAREHOUSE_SQL = f"""
WITH {staged_ctes(255)},
d AS (SELECT DISTINCT {sec_ts('e.ts')} AS start_time, e.user_id, e.level, s.song_id, s.artist_id,
             CAST(e.session_id AS BIGINT) AS session_id, e.location, e.user_agent {_ROUNDED_JOIN})
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST, user_id NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) - 1 AS songplay_id, *, CAST(NULL AS DECIMAL(18,0)) AS duration
FROM d"""

FACT_PLAYS_CHECKED_SQL = f"""
WITH {staged_ctes(256)}
SELECT md5(CAST(e.session_id AS VARCHAR) || strftime({sec_ts('e.ts')}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {sec_ts('e.ts')} AS start_time, e.user_id, e.level, s.song_id, s.artist_id,
       CAST(e.session_id AS BIGINT) AS session_id, e.location, e.user_agent {_ROUNDED_JOIN}"""

DIM_TIME_CHECKED_SQL = f"""
WITH f AS ({FACT_PLAYS_CHECKED_SQL})
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       CAST(month(start_time) AS VARCHAR) AS month, year(start_time) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday FROM f"""

FACT_PLAYS_LAKE_SQL = f"""
WITH cat AS (
  SELECT title, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY file_path, record_no) AS rn
    FROM song_records) WHERE rn = 1),
j AS (
  SELECT l.*, c.song_id, c.artist_id,
         row_number() OVER (PARTITION BY l.ts ORDER BY l.sessionId, l.itemInSession, l.userId, l.level,
                            c.song_id, c.artist_id, l.location, l.userAgent) AS rn
  FROM activity_log l JOIN cat c ON l.song = c.title)
SELECT ts AS songplay_id, {ms_ts('ts')} AS start_time, TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id,
       level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent,
       year({ms_ts('ts')}) AS year, month({ms_ts('ts')}) AS month
FROM j WHERE rn = 1"""
