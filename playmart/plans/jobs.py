"""End-to-end loads of the star schema and the lookup tables.

Every job writes tables through the catalog and returns
the row counts of what it wrote. Output folders live under a root the caller
names (on a cluster, a shared path); each job creates its own namespace there.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.matching import exact_keys_from_dims
from playmart.operators.merge import insert_ignore, upsert_columns, upsert_rows
from playmart.operators.quality import Check, enforce, quality_report
from playmart.operators.relational import first_record_per_file
from playmart.operators.sinks import (CSV_QUOTED, read_csv_quoted, write_csv_quoted, write_keyed_table, write_many_folders,
                                      write_parquet, write_partitioned)
from playmart.operators.tables import (append_table, create_table, describe_tables, load_dimension, new_location,
                                       replace_table, reset_namespace, table_counts, table_location)
from playmart.plans import lookups, star
from playmart.plans.sql_common import staged_ctes
from playmart.plans.staging import fill_staging, judge_events, judge_songs
from playmart.session import fresh_path, work_root
from playmart.sources import tables

STAR_COLUMNS = {
    "songs": [("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
              ("duration", "double")],
    "artists": [("artist_id", "string"), ("name", "string"), ("location", "string"),
                ("latitude", "double"), ("longitude", "double")],
    "users": [("user_id", "int"), ("first_name", "string"), ("last_name", "string"),
              ("gender", "string"), ("level", "string")],
    "time": [("start_time", "timestamp_ntz"), ("hour", "int"), ("day", "int"), ("week", "int"),
             ("month", "int"), ("year", "int"), ("weekday", "string")],
    "songplays": [("songplay_id", "bigint"), ("start_time", "timestamp_ntz"), ("user_id", "int"),
                  ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
                  ("session_id", "bigint"), ("location", "string"), ("user_agent", "string")],
}
STAR_KEYS = {"songs": ["song_id"], "artists": ["artist_id"], "users": ["user_id"],
             "time": ["start_time"], "songplays": ["songplay_id"]}
STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]
# What merges must remember: the play that set each user's level, and the ids each load has taken.
MERGE_STATE = {
    "user_levels": [("user_id", "int"), ("latest_play", "struct<ts: bigint, sessionId: bigint, itemInSession: int>")],
    "songplay_loads": [("load", "string"), ("path", "string"), ("max_id", "bigint")],
}


def _namespace(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ---------------------------------------------------------------- row-wise merge profile

def create_upsert_star(spark: SparkSession, namespace: str, location: str) -> None:
    """An empty star schema for the merge load."""
    reset_namespace(spark, namespace, os.path.join(location, "_catalog"))
    for name in STAR_TABLES:
        create_table(spark, f"{namespace}.{name}", STAR_COLUMNS[name], location)
    for name, columns in MERGE_STATE.items():
        create_table(spark, f"{namespace}.{name}", columns, location)


def describe_star(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a loaded star schema with column types and declared key columns."""
    return describe_tables(spark, namespace, STAR_KEYS)


def merge_catalog(spark: SparkSession, records: DataFrame, namespace: str) -> None:
    """Add unseen songs and artists; stored rows win, then the first record of a batch."""
    ns = namespace
    arrival = ["file_path", "record_no"]
    songs_batch = records.select(*[c for c, _ in STAR_COLUMNS["songs"]], *arrival)
    append_table(insert_ignore(spark.table(f"{ns}.songs"), songs_batch, ["song_id"], arrival),
                 f"{ns}.songs")
    artists_batch = records.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"), *arrival)
    append_table(insert_ignore(spark.table(f"{ns}.artists"), artists_batch, ["artist_id"], arrival),
                 f"{ns}.artists")


def merge_users(spark: SparkSession, log: DataFrame, namespace: str, location: str) -> None:
    """Add unseen users; a stored user's level changes only if the batch holds a later play than the one that set it."""
    work_root(spark)
    levels = spark.table(f"{namespace}.user_levels")
    stored = levels.select("user_id", F.col("latest_play").alias("_stored"))
    newer = (star.users_with_latest_play(log).join(stored, "user_id", "left")
             .where(F.col("_stored").isNull() | (F.col("latest_play") >= F.col("_stored"))).drop("_stored").checkpoint())
    users = upsert_columns(spark.table(f"{namespace}.users"), newer.withColumn("_o", F.lit(0)), ["user_id"], ["level"],
                           ["_o"])
    replace_table(spark, users, f"{namespace}.users", location)
    replace_table(spark, upsert_rows(levels, newer, ["user_id"], ["user_id"]), f"{namespace}.user_levels", location)


def append_plays(spark: SparkSession, log: DataFrame, namespace: str, location: str, load: str) -> DataFrame:
    """Append a batch's plays to ``songplays`` under ids that no other load has taken; returns them.

    The numbered plays are written aside and recorded under the name of the load first.
    A load that stopped halfway and is applied again takes them from there and appends
    only what is missing.
    """
    loads, songplays = spark.table(f"{namespace}.songplay_loads"), f"{namespace}.songplays"
    known = loads.where(F.col("load") == load).select("path").first()
    if known:
        path = known["path"]
    else:
        path = os.path.join(location, "_batches", uuid.uuid4().hex[:12])
        last = loads.agg(F.max("max_id")).first()[0] or 0
        keys = exact_keys_from_dims(spark.table(f"{namespace}.songs"), spark.table(f"{namespace}.artists"))
        star.plays_upsert(log, start_id=last + 1, keys=keys).write.parquet(path)
    added = spark.read.schema(spark.table(songplays).schema).parquet(path)
    if not known:
        append_table(added.agg(F.lit(load).alias("load"), F.lit(path).alias("path"),
                               F.coalesce(F.max("songplay_id"), F.lit(last)).alias("max_id")),
                     f"{namespace}.songplay_loads")
        append_table(added, songplays)
        return added
    first = added.agg(F.min("songplay_id")).first()[0]
    if first is not None:
        stored = spark.table(songplays).where(F.col("songplay_id") >= first).select("songplay_id")
        append_table(added.join(stored, "songplay_id", "left_anti"), songplays)
    return added


def merge_log(spark: SparkSession, log: DataFrame, namespace: str, location: str, load: str | None = None) -> DataFrame:
    """Apply a batch of log events: users merged, new play times inserted, plays appended.

    Applying a batch again under the same ``load`` name changes nothing. Returns the batch's plays.
    """
    merge_users(spark, log, namespace, location)
    times = star.time_millis(log, "name").where(F.col("start_time").isNotNull())
    append_table(insert_ignore(spark.table(f"{namespace}.time"), times, ["start_time"], ["start_time"]),
                 f"{namespace}.time")
    return append_plays(spark, log, namespace, location, load or uuid.uuid4().hex)


def run_upsert(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str,
               location: str, create: bool = True, first_per_file: bool = False) -> DataFrame:
    """Merge the catalog, then the log, into a star schema; return rows per table.

    With ``first_per_file`` only the first record of each catalog file is loaded.
    """
    if first_per_file:
        records = first_record_per_file(records)
    if create:
        create_upsert_star(spark, namespace, location)
    merge_catalog(spark, records, namespace)
    merge_log(spark, log, namespace, location)
    return table_counts(spark, {t: f"{namespace}.{t}" for t in STAR_TABLES})


def upsert_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Load catalog then log into a fresh star schema by first-wins and latest-level merges."""
    location = fresh_path(spark, "upsert-star")
    counts = run_upsert(spark, tables.song_records(spark, root), tables.activity_log(spark, root),
                        _namespace("upsert"), location)
    return _materialize(spark, counts, location)


def first_record_star_load(spark: SparkSession, root: str) -> DataFrame:
    """The merge load with only the first record of each catalog file; rows per table and plays with a song."""
    location, ns = fresh_path(spark, "first-record-star"), _namespace("first_record")
    counts = run_upsert(spark, tables.song_records(spark, root), tables.activity_log(spark, root), ns, location,
                        first_per_file=True)
    matched = spark.table(f"{ns}.songplays").agg(F.count("song_id").alias("matched_rows")).select(
        F.lit("songplays").alias("table_name"), "matched_rows")
    return _materialize(spark, counts.join(matched, "table_name", "left"), location)


def _materialize(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Write a small result next to the job's tables and read it back, fixing it in time."""
    path = os.path.join(location, "_result")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- staged profiles


def stage_inputs(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str,
                 location: str, limit: int) -> None:
    """Replace the staging tables and their quarantines with the current inputs, each read once."""
    for name, judged, columns, origin in (
            ("staging_events", judge_events(log, limit), schemas.STAGED_EVENT_COLUMNS, ["file_path"]),
            ("staging_songs", judge_songs(records, limit), schemas.STAGED_SONG_COLUMNS, ["file_path", "record_no"])):
        fill_staging(spark, judged, f"{namespace}.{name}", [c for c, _ in columns], origin, location)


def run_warehouse(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str,
                  location: str, limit: int = 255) -> DataFrame:
    """Stage both inputs, then fill five tables from the staging tables only."""
    reset_namespace(spark, namespace, os.path.join(location, "_catalog"))
    stage_inputs(spark, records, log, namespace, location, limit)
    ev = spark.table(f"{namespace}.staging_events")
    so = spark.table(f"{namespace}.staging_songs")
    outputs = {
        "songplays": star.plays_warehouse(ev, so),
        "users": star.users_distinct(ev),
        "songs": star.songs_distinct(so),
        "artists": star.artists_distinct(so),
        "time": star.time_seconds(ev),
    }
    for name, df in outputs.items():
        replace_table(spark, df, f"{namespace}.{name}", location)
    return table_counts(spark, {t: f"{namespace}.{t}" for t in
                                ["staging_events", "staging_songs", *outputs]})


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage catalog and log, then build the distinct-row star schema."""
    location = fresh_path(spark, "warehouse-star")
    counts = run_warehouse(spark, tables.song_records(spark, root), tables.activity_log(spark, root),
                           _namespace("warehouse"), location)
    return _materialize(spark, counts, location)


DEFAULT_CHECKS = [Check("songs_null_song_id", "SELECT count(*) FROM {ns}.songs WHERE song_id IS NULL", 0)]


def run_checked(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str,
                location: str, checks=None, limit: int = 256, create: bool = True,
                append_dimensions: bool | Collection[str] = False) -> tuple[DataFrame, DataFrame]:
    """Stage, append the fact, replace the dimensions, build time from the loaded fact, check.

    With ``create=False`` the load goes on in a namespace loaded before. The tables named
    in ``append_dimensions`` (of users, songs and artists; True for all three) keep their
    rows and gain unseen keys only; the others are replaced.
    Returns (row counts, quality report); raises after writing the report if a check failed.
    """
    if create:
        reset_namespace(spark, namespace, os.path.join(location, "_catalog"))
    stage_inputs(spark, records, log, namespace, location, limit)
    ev = spark.table(f"{namespace}.staging_events")
    so = spark.table(f"{namespace}.staging_songs")
    fact = star.plays_checked(ev, so)
    if create:
        create_table(spark, f"{namespace}.songplays", fact.dtypes, location)
    append_table(fact, f"{namespace}.songplays")
    for name, df in {"users": star.users_distinct(ev), "songs": star.songs_distinct(so),
                     "artists": star.artists_distinct(so)}.items():
        append = append_dimensions if isinstance(append_dimensions, bool) else name in append_dimensions
        load_dimension(spark, df, f"{namespace}.{name}", location, append, STAR_KEYS[name])
    replace_table(spark, star.time_from_fact(spark.table(f"{namespace}.songplays")),
                  f"{namespace}.time", location)
    counts = _materialize(spark, table_counts(spark, {t: f"{namespace}.{t}" for t in [
        "staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]}),
        os.path.join(location, f"counts-{uuid.uuid4().hex[:12]}"))
    report = run_quality_checks(spark, namespace, location, checks)
    enforce(report)
    return counts, report


def run_quality_checks(spark: SparkSession, namespace: str, location: str, checks=None) -> DataFrame:
    """Evaluate the checks against a namespace and keep the report as a table."""
    checks = [Check(c.name, c.sql.format(ns=namespace), c.expected) for c in (checks or DEFAULT_CHECKS)]
    report = quality_report(spark, checks)
    replace_table(spark, report, f"{namespace}.quality_report", location)
    return spark.table(f"{namespace}.quality_report")


def checked_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage, load fact then dimensions, and stop on a failed quality check."""
    location = fresh_path(spark, "checked-star")
    counts, _ = run_checked(spark, tables.song_records(spark, root), tables.activity_log(spark, root),
                            _namespace("checked"), location)
    return counts


LOAD_MONTH = r"^.*?(\d{4})/(\d{2})/"


def load_by_month(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str, location: str) -> DataFrame:
    """Load the checked star one log month after the other; returns rows per month and table.

    The month is the YYYY/MM folder of a log file. Users and artists keep their rows and
    gain unseen keys, songs are replaced and time is built again from all plays. Quality
    checks run after each month and stop the job when one fails.
    """
    # One row for each folder, of which a month has one or a few.
    folders = log.select(F.regexp_extract("file_path", LOAD_MONTH, 0).alias("folder")).distinct().where("folder != ''")
    months: dict[str, list[str]] = {}
    for r in folders.select("folder", F.concat_ws("-", *[F.regexp_extract("folder", LOAD_MONTH, i) for i in (1, 2)])
                            .alias("month")).collect():
        months.setdefault(r["month"], []).append(r["folder"])
    loaded = []
    for month in sorted(months):
        # A filter by the start of the path passes over files and row groups of other months.
        rows = log.where(reduce(lambda a, b: a | b, [F.col("file_path").startswith(f) for f in months[month]]))
        counts, _ = run_checked(spark, records, rows, namespace, location, create=not loaded,
                                append_dimensions=("users", "artists"))
        loaded.append(counts.where(F.col("table_name").isin(STAR_TABLES))
                      .select(F.lit(month).alias("load_month"), "table_name", "row_count"))
    return reduce(DataFrame.unionByName, loaded) if loaded else spark.createDataFrame(
        [], "load_month string, table_name string, row_count bigint")


def monthly_star_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the checked star month by month into the same tables; rows of each table after each month."""
    return load_by_month(spark, tables.song_records(spark, root), tables.activity_log(spark, root), _namespace("monthly"),
                         fresh_path(spark, "monthly-star"))


def quality_check_run(spark: SparkSession, root: str, checks=None, namespace: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Quality report of the checked star schema; the job fails on a failed check.

    Checks the tables loaded in ``namespace``, whose report goes under ``location``;
    without a namespace, the star schema is loaded first. The error raised for a failed
    check carries the whole report.
    """
    location = location or fresh_path(spark, "checked-star")
    if namespace is None:
        return run_checked(spark, tables.song_records(spark, root), tables.activity_log(spark, root),
                           _namespace("checked"), location, checks)[1]
    report = run_quality_checks(spark, namespace, location, checks)
    enforce(report)
    return report


# ---------------------------------------------------------------- lake profile

LAKE_LAYOUT = {"songs": ["year", "artist_id"], "artists": [], "users": [],
               "time": ["year", "month"], "songplays": ["year", "month"]}


def run_lake(spark: SparkSession, records: DataFrame, log: DataFrame, output_root: str) -> DataFrame:
    """Write five Parquet datasets; fails rather than overwrite an existing dataset."""
    outputs = {
        "songs": star.songs_first(records),
        "artists": star.artists_first(records),
        "users": star.users_lake(log),
        "time": star.time_millis(log, None),
        "songplays": star.plays_lake(log, records),
    }
    # Songs have nearly a folder each, so their rows are counted as they are written.
    songs = write_many_folders(outputs["songs"], os.path.join(output_root, "songs"), LAKE_LAYOUT["songs"], ["song_id"])
    out = spark.range(1).select(F.lit("songs").alias("table_name"), F.lit(songs).cast("bigint").alias("row_count"))
    for name, df in list(outputs.items())[1:]:
        path = os.path.join(output_root, name)
        by = LAKE_LAYOUT[name]
        if by:
            write_partitioned(df, path, by, mode="errorifexists", spread=["start_time"])
        else:
            write_parquet(df, path, mode="errorifexists")
        out = out.unionByName(read_lake_table(spark, output_root, name, df.schema)
                              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return out


def read_lake_table(spark: SparkSession, output_root: str, name: str, schema=None) -> DataFrame:
    """Read a lake dataset back, partition columns included, with its declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(output_root, name))


def lake_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Turn catalog and log into five partitioned Parquet datasets."""
    location = fresh_path(spark, "lake-star")
    counts = run_lake(spark, tables.song_records(spark, root), tables.activity_log(spark, root), location)
    return _materialize(spark, counts, location)


# ---------------------------------------------------------------- keyed lookup profile

KEYED = {
    "plays_by_session": (lookups.session_rows, ["session_id"], ["item_in_session"]),
    "plays_by_user_session": (lookups.user_session_rows, ["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (lookups.song_rows, ["song_title"], ["user_id"]),
}


def run_keyed(spark: SparkSession, lines: DataFrame, namespace: str, location: str,
              create: bool = True) -> DataFrame:
    """CSV lines to a quoted extract and three keyed tables; rows with an existing key replace it."""
    if create:
        reset_namespace(spark, namespace, os.path.join(location, "_catalog"))
    extract, table = lookups.extract_plays(lines), f"{namespace}.event_extract"
    if not spark.catalog.tableExists(table):  # each load adds a folder below that of the table
        options = ", ".join(f"'{k}' '{v}'" for k, v in {**CSV_QUOTED, "recursiveFileLookup": "true"}.items())
        spark.sql(f"CREATE TABLE {table} ({schemas.ddl(extract.dtypes)}) USING csv OPTIONS ({options}) "
                  f"LOCATION '{new_location(location, table)}'")
    path = os.path.join(table_location(spark, table), uuid.uuid4().hex[:12])
    write_csv_quoted(extract, path)
    spark.catalog.refreshTable(table)
    written = read_csv_quoted(spark, path, extract.schema)
    counts = {"event_extract": written}
    for name, (build, pkey, ckey) in KEYED.items():
        table = f"{namespace}.{name}"
        new = build(written)
        if spark.catalog.tableExists(table):
            keys = pkey + ckey
            new = upsert_rows(spark.table(table), new, keys, keys)
        tmp = f"{table}__next"
        write_keyed_table(new, tmp, os.path.join(location, name, uuid.uuid4().hex[:12]), pkey, ckey)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {tmp} RENAME TO {table}")
        counts[name] = spark.table(table)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse the CSV export, write the quoted extract, and build three keyed lookup tables."""
    location = fresh_path(spark, "keyed")
    counts = run_keyed(spark, tables.csv_event_lines(spark, root), _namespace("keyed"), location)
    return _materialize(spark, counts, location)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
                                for name, sql in parts.items())


def _staged_counts(limit: int) -> dict[str, str]:
    return {"staging_events": f"WITH {staged_ctes(limit)} SELECT * FROM staged_events",
            "staging_songs": f"WITH {staged_ctes(limit)} SELECT * FROM staged_songs"}


UPSERT_STAR_LOAD_SQL = _counts_sql({
    "songs": star.DIM_SONGS_FIRST_SQL, "artists": star.DIM_ARTISTS_FIRST_SQL,
    "users": star.DIM_USERS_LATEST_LEVEL_SQL, "time": star.DIM_TIME_MILLIS_SQL,
    "songplays": star.FACT_PLAYS_UPSERT_SQL})

WAREHOUSE_STAR_LOAD_SQL = _counts_sql({
    **_staged_counts(255), "songplays": star.FACT_PLAYS_WAREHOUSE_SQL, "users": star.DIM_USERS_DISTINCT_SQL,
    "songs": star.DIM_SONGS_DISTINCT_SQL, "artists": star.DIM_ARTISTS_DISTINCT_SQL,
    "time": star.DIM_TIME_SECONDS_SQL})

CHECKED_STAR_LOAD_SQL = _counts_sql({
    **_staged_counts(256), "songplays": star.FACT_PLAYS_CHECKED_SQL,
    "users": f"""WITH {staged_ctes(256)} SELECT DISTINCT user_id, first_name, last_name, gender, level
                 FROM staged_events WHERE page = 'NextSong' AND user_id IS NOT NULL""",
    "songs": f"""WITH {staged_ctes(256)} SELECT DISTINCT song_id, title, artist_id, year, duration
                 FROM staged_songs""",
    "artists": f"""WITH {staged_ctes(256)} SELECT DISTINCT artist_id, artist_name, artist_location,
                   artist_latitude, artist_longitude FROM staged_songs""",
    "time": star.DIM_TIME_CHECKED_SQL})

LAKE_STAR_LOAD_SQL = _counts_sql({
    "songs": star.DIM_SONGS_FIRST_SQL, "artists": star.DIM_ARTISTS_FIRST_SQL,
    "users": star.DIM_USERS_LAKE_SQL, "time": star.DIM_TIME_LAKE_SQL, "songplays": star.FACT_PLAYS_LAKE_SQL})

KEYED_LOOKUP_LOAD_SQL = _counts_sql({
    "event_extract": lookups.PLAY_EXTRACT_SQL, "plays_by_session": lookups.PLAYS_BY_SESSION_SQL,
    "plays_by_user_session": lookups.PLAYS_BY_USER_SESSION_SQL,
    "listeners_by_song": lookups.LISTENERS_BY_SONG_SQL})

QUALITY_CHECK_RUN_SQL = f"""
WITH {staged_ctes(256)},
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs)
SELECT 'songs_null_song_id' AS check_name, count(*) FILTER (WHERE song_id IS NULL) AS actual,
       0 AS expected, count(*) FILTER (WHERE song_id IS NULL) = 0 AS passed
FROM s"""

FIRST_RECORD_STAR_LOAD_SQL = """
WITH song_records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_no, song_id) AS rn FROM main.song_records)
  WHERE rn = 1),
plays AS (FACT)
SELECT t.table_name, t.row_count, CASE WHEN t.table_name = 'songplays' THEN (SELECT count(song_id) FROM plays) END
       AS matched_rows
FROM (COUNTS) t""".replace("FACT", star.FACT_PLAYS_UPSERT_SQL).replace("COUNTS", UPSERT_STAR_LOAD_SQL)

# Rows that the loads up to each month have brought.
MONTHLY_STAR_BACKFILL_SQL = f"""
WITH {staged_ctes(256)},
months AS (SELECT DISTINCT replace(regexp_extract(file_path, '[0-9]{{4}}/[0-9]{{2}}'), '/', '-') AS load_month
           FROM activity_log),
plays AS (SELECT *, replace(regexp_extract(file_path, '[0-9]{{4}}/[0-9]{{2}}'), '/', '-') AS played
          FROM staged_events WHERE page = 'NextSong' AND user_id IS NOT NULL),
fact AS (SELECT played FROM plays p LEFT JOIN staged_songs s
         ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration),
counts AS (
  SELECT load_month, (SELECT count(*) FROM fact WHERE played <= load_month) AS songplays,
         (SELECT count(DISTINCT user_id) FROM plays WHERE played <= load_month) AS users,
         (SELECT count(DISTINCT artist_id) FROM staged_songs) AS artists,
         (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs)) AS songs
  FROM months)
SELECT load_month, unnest(['songplays', 'time', 'users', 'artists', 'songs']) AS table_name,
       unnest([songplays, songplays, users, artists, songs]) AS row_count
FROM counts"""

REFERENCE_SQL_QUERIES = ["upsert_star_load", "warehouse_star_load", "checked_star_load", "lake_star_load",
                         "keyed_lookup_load", "quality_check_run", "first_record_star_load", "monthly_star_backfill"]
