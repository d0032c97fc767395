"""Staging: typed, keyless copies of the inputs, with a quarantine for rows that do not fit.

The staging tables use whole-number decimals for durations, lengths and
coordinates, int ids and a byte limit on text, as a column store would enforce
on load. Rows that break a rule are not dropped silently: each split returns the
quarantined rows with a reason.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import first_over_limit
from playmart.functions.time import whole_decimal
from playmart.operators.tables import replace_divided, replace_table, reset_namespace
from playmart.plans.sql_common import CSV_EVENTS_CTE
from playmart.session import fresh_path
from playmart.sources import csv_lines, json_lines, tables

DEFAULT_TEXT_LIMIT = 255

SONG_TEXT = ["artist_id", "artist_location", "artist_name", "song_id", "title"]
EVENT_TEXT = [n for n, t in schemas.STAGED_EVENT_COLUMNS if t == "string"]


def _too_long(columns, limit: int):
    bad = first_over_limit(columns, limit)
    return F.when(bad.isNotNull(), F.concat(F.lit("text over limit: "), bad))


def fill_staging(spark: SparkSession, judged: DataFrame, table: str, columns: Sequence[str], origin: Sequence[str],
                 location: str) -> DataFrame:
    """Replace a staging table and ``<table>_quarantine`` with the good and the bad rows of ``judged``.

    Bad rows are those with a ``reason``, which the quarantine keeps with the columns of
    their ``origin``. Both tables are written in one pass. Returns the staged rows.
    """
    replace_divided(spark, judged.withColumn("fits", F.col("reason").isNull()), "fits",
                    {True: (table, columns), False: (f"{table}_quarantine", [*origin, "reason"])}, location)
    return spark.table(table)


def staging_place(spark: SparkSession, namespace: str | None) -> tuple[str, str]:
    """A namespace for staging tables, made anew unless one is named, and a folder for their files."""
    location = fresh_path(spark, "staging")
    if namespace is None:
        namespace = f"staging_{uuid.uuid4().hex[:10]}"
        reset_namespace(spark, namespace, os.path.join(location, "_catalog"))
    return namespace, location


# ---------------------------------------------------------------- catalog

def judge_songs(records: DataFrame, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Typed catalog records with the reason to quarantine them, null for good ones."""
    return records.select(
        "num_songs", "artist_id",
        whole_decimal("artist_latitude").alias("artist_latitude"),
        whole_decimal("artist_longitude").alias("artist_longitude"),
        "artist_location", "artist_name", "song_id", "title",
        whole_decimal("duration").alias("duration"), "year", "file_path", "record_no",
        _too_long(SONG_TEXT, limit).alias("reason"))


def stage_songs(records: DataFrame, limit: int = DEFAULT_TEXT_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined) catalog records; quarantined rows keep file_path and record_no."""
    judged = judge_songs(records, limit)
    return (judged.where("reason is null").select(*[n for n, _ in schemas.STAGED_SONG_COLUMNS]),
            judged.where("reason is not null").select("file_path", "record_no", "reason"))


def stage_song_records(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT,
                       namespace: str | None = None) -> DataFrame:
    """Fill ``staging_songs`` with every record within the text limit, and its quarantine with the others."""
    namespace, location = staging_place(spark, namespace)
    return fill_staging(spark, judge_songs(tables.song_records(spark, root), limit), f"{namespace}.staging_songs",
                        [n for n, _ in schemas.STAGED_SONG_COLUMNS], ["file_path", "record_no"], location)


# ---------------------------------------------------------------- parsed log

def judge_events(log: DataFrame, limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Typed events of the parsed activity log with the reason to quarantine them, null for good ones."""
    typed = log.select(
        "artist", "auth", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").alias("item_in_session"), F.col("lastName").alias("last_name"),
        whole_decimal("length").alias("length"), "level", "location", "method", "page",
        whole_decimal("registration").alias("registration"),
        F.col("sessionId").alias("session_id"), "song", "status", "ts",
        F.col("userAgent").alias("user_agent"),
        F.nullif(F.col("userId"), F.lit("")).try_cast("int").alias("user_id"),
        "file_path")
    return typed.withColumn("reason", _too_long(EVENT_TEXT, limit))


def stage_events(log: DataFrame, limit: int = DEFAULT_TEXT_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined) events from the parsed activity log."""
    judged = judge_events(log, limit)
    return (judged.where("reason is null").select(*[n for n, _ in schemas.STAGED_EVENT_COLUMNS]),
            judged.where("reason is not null").select("file_path", "reason"))


# ---------------------------------------------------------------- raw JSON lines

def read_jsonpaths(paths_df: DataFrame) -> list[str]:
    """The path file's paths in position order (a small, fixed configuration table)."""
    rows = paths_df.orderBy("position").select("path").collect()
    return [r["path"] for r in rows]


def judge_json_lines(lines: DataFrame, paths: list[str], limit: int = DEFAULT_TEXT_LIMIT) -> DataFrame:
    """Typed events of raw JSON lines, filled by position from ``paths``, with the reason to quarantine a line."""
    raw_cols = [(n, "string") if n == "user_id" else (n, "double" if t.startswith("decimal") else t)
                for n, t in schemas.STAGED_EVENT_COLUMNS]
    whole = F.coalesce(json_lines.is_json_object(F.col("line")), F.lit(False))
    parsed = json_lines.extract_by_paths(lines.withColumn("_whole", whole), "line", paths, raw_cols)
    typed = parsed.select(
        "file_path", "line_no", "_whole",
        *[(whole_decimal(n) if t.startswith("decimal") else
           F.nullif(F.col(n), F.lit("")).try_cast("int") if n == "user_id" else F.col(n)).alias(n)
          for n, t in schemas.STAGED_EVENT_COLUMNS])
    return typed.withColumn("reason", F.when(~F.col("_whole"), "not a JSON object")
                            .otherwise(_too_long(EVENT_TEXT, limit))).drop("_whole")


def stage_json_lines(lines: DataFrame, paths: list[str], limit: int = DEFAULT_TEXT_LIMIT
                     ) -> tuple[DataFrame, DataFrame]:
    """(staged, quarantined) events from raw JSON lines, filled by position from ``paths``."""
    judged = judge_json_lines(lines, paths, limit)
    return (judged.where("reason is null").select(*[n for n, _ in schemas.STAGED_EVENT_COLUMNS]),
            judged.where("reason is not null").select("file_path", "line_no", "reason"))


def stage_log_jsonpaths(spark: SparkSession, root: str, limit: int = DEFAULT_TEXT_LIMIT,
                        namespace: str | None = None) -> DataFrame:
    """Fill ``staging_events`` from the raw JSON log lines by the path file, and its quarantine with bad lines."""
    namespace, location = staging_place(spark, namespace)
    paths = read_jsonpaths(tables.log_jsonpaths(spark, root))
    return fill_staging(spark, judge_json_lines(tables.json_event_lines(spark, root), paths, limit),
                        f"{namespace}.staging_events", [n for n, _ in schemas.STAGED_EVENT_COLUMNS],
                        ["file_path", "line_no"], location)


# ---------------------------------------------------------------- all or nothing

def judge_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, malformed_lines and first_malformed_line; a line delivered again counts once.

    Lines are judged and combined before each shuffle, so no text leaves its task.
    """
    bad = ~F.coalesce(json_lines.is_json_object(F.col("line")), F.lit(False))
    judged = lines.groupBy("file_path", "line_no").agg(F.max(bad).alias("bad"))
    return judged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("malformed_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_malformed_line"))


def load_whole_files(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Replace ``table`` with the events of those files that have no malformed line.

    One malformed line keeps its whole file out and no other file. Returns one row per
    file with its verdict and the rows it brought.
    """
    path = os.path.join(location, f"verdicts-{uuid.uuid4().hex[:12]}")
    judge_files(lines).write.parquet(path)
    verdicts = spark.read.parquet(path)
    good = lines.join(verdicts.where("malformed_lines = 0").select("file_path"), "file_path", "left_semi")
    events = json_lines.parse_events(good.dropDuplicates(["file_path", "line_no"]))
    replace_table(spark, events, table, location)
    loaded = spark.table(table).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return verdicts.join(loaded, "file_path", "left").select(
        "file_path", "lines", "malformed_lines", "first_malformed_line", (F.col("malformed_lines") == 0).alias("loaded"),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))


def strict_log_load(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Load raw log files whole or not at all into ``strict_events``; the outcome per file."""
    namespace, location = staging_place(spark, namespace)
    return load_whole_files(spark, tables.json_event_lines(spark, root), f"{namespace}.strict_events", location)


# ---------------------------------------------------------------- CSV export

def judge_csv_events(lines: DataFrame) -> DataFrame:
    """Typed events of the CSV export's lines with the reason to quarantine a line; line 0 is a file's header."""
    data = lines.where(F.col("line_no") != 0)
    n = len(schemas.CSV_HEADER)
    fields = csv_lines.split_fields(F.col("line"), [name for name, _ in schemas.CSV_EVENT_COLUMNS])
    shaped = data.withColumn("_ok", csv_lines.has_fields(F.col("line"), n)).withColumn("_f", fields)
    typed_cols = []
    bad_number = F.lit(False)
    for name, t in schemas.CSV_EVENT_COLUMNS:
        raw = F.nullif(F.col("_f")[name], F.lit(""))
        if t == "string":
            typed_cols.append(raw.alias(name))
        else:
            v = raw.try_cast(t)
            typed_cols.append(v.alias(name))
            bad_number = bad_number | (raw.isNotNull() & v.isNull())
    return shaped.select(
        *typed_cols, F.col("file_path").alias("source_file"), "line_no",
        F.when(~F.col("_ok"), F.lit(f"not {n} fields")).when(bad_number, F.lit("unparsable number")).alias("reason"))


def parse_csv_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantined) from the CSV export's lines; each file's line 0 is its header."""
    judged = judge_csv_events(lines)
    return (judged.where("reason is null").drop("reason"),
            judged.where("reason is not null").select("source_file", "line_no", "reason"))


def stage_csv_events(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Fill ``staging_csv_events`` from the daily CSV export, and its quarantine with malformed lines."""
    namespace, location = staging_place(spark, namespace)
    origin = ["source_file", "line_no"]
    return fill_staging(spark, judge_csv_events(tables.csv_event_lines(spark, root)), f"{namespace}.staging_csv_events",
                        [*[n for n, _ in schemas.CSV_EVENT_COLUMNS], *origin], origin, location)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["stage_song_records", "stage_log_jsonpaths", "strict_log_load"]

STRICT_LOG_LOAD_SQL = """
WITH l AS (
  SELECT file_path, line_no, bool_or(NOT CASE WHEN coalesce(json_valid(line), false)
                                              THEN json_type(line) = 'OBJECT' ELSE false END) AS bad
  FROM json_event_lines GROUP BY file_path, line_no)
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE bad) AS malformed_lines,
       min(line_no) FILTER (WHERE bad) AS first_malformed_line, NOT bool_or(bad) AS loaded,
       CASE WHEN bool_or(bad) THEN 0 ELSE count(*) END AS rows_loaded
FROM l GROUP BY file_path"""

STAGE_SONG_RECORDS_SQL = """
SELECT num_songs, artist_id, CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude, artist_location, artist_name,
       song_id, title, CAST(duration AS DECIMAL(18,0)) AS duration, year
FROM song_records
WHERE coalesce(octet_length(encode(artist_id)) <= 255, true)
  AND coalesce(octet_length(encode(artist_location)) <= 255, true)
  AND coalesce(octet_length(encode(artist_name)) <= 255, true)
  AND coalesce(octet_length(encode(song_id)) <= 255, true) AND coalesce(octet_length(encode(title)) <= 255, true)"""

STAGE_LOG_JSONPATHS_SQL = """
WITH o AS (
  SELECT line FROM json_event_lines
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END),
f AS (
  SELECT line->>'$.artist' AS artist, line->>'$.auth' AS auth, line->>'$.firstName' AS first_name,
         line->>'$.gender' AS gender, TRY_CAST(line->>'$.itemInSession' AS INTEGER) AS item_in_session,
         line->>'$.lastName' AS last_name,
         CAST(TRY_CAST(line->>'$.length' AS DOUBLE) AS DECIMAL(18,0)) AS length,
         line->>'$.level' AS level, line->>'$.location' AS location, line->>'$.method' AS method,
         line->>'$.page' AS page,
         CAST(TRY_CAST(line->>'$.registration' AS DOUBLE) AS DECIMAL(18,0)) AS registration,
         TRY_CAST(line->>'$.sessionId' AS INTEGER) AS session_id, line->>'$.song' AS song,
         TRY_CAST(line->>'$.status' AS INTEGER) AS status, TRY_CAST(line->>'$.ts' AS BIGINT) AS ts,
         line->>'$.userAgent' AS user_agent, TRY_CAST(nullif(line->>'$.userId', '') AS INTEGER) AS user_id
  FROM o)
SELECT * FROM f
WHERE coalesce(octet_length(encode(artist)) <= 255, true) AND coalesce(octet_length(encode(auth)) <= 255, true)
  AND coalesce(octet_length(encode(first_name)) <= 255, true) AND coalesce(octet_length(encode(gender)) <= 255, true)
  AND coalesce(octet_length(encode(last_name)) <= 255, true) AND coalesce(octet_length(encode(level)) <= 255, true)
  AND coalesce(octet_length(encode(location)) <= 255, true) AND coalesce(octet_length(encode(method)) <= 255, true)
  AND coalesce(octet_length(encode(page)) <= 255, true) AND coalesce(octet_length(encode(song)) <= 255, true)
  AND coalesce(octet_length(encode(user_agent)) <= 255, true)"""

REFERENCE_SQL_QUERIES.append("stage_csv_events")

STAGE_CSV_EVENTS_SQL = f"""
WITH {CSV_EVENTS_CTE}
SELECT * FROM csv_events"""
