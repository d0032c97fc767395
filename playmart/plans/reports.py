"""Ingestion and catalog quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import fold, non_empty
from playmart.functions.time import epoch_to_timestamp, utc_date
from playmart.operators.matching import ARRIVAL, exact_song_keys, first_songs, match_first
from playmart.operators.merge import upsert_rows
from playmart.operators.quality import key_violations as find_key_violations
from playmart.operators.relational import dedup_by_key, filter_plays, first_record_per_file as first_rows
from playmart.plans.events import clean_plays
from playmart.plans.sql_common import EXACT_KEYS_CTE, clean_cte, ms_ts, sec_ts, staged_ctes
from playmart.plans.staging import parse_csv_events, stage_events, stage_songs
from playmart.plans.star import (artists_first, plays_checked, plays_upsert, songs_first, time_from_fact,
                                 time_millis, users_distinct, users_latest_level)
from playmart.sources import csv_lines, json_lines, tables

# ---------------------------------------------------------------- ingestion


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows, unreadable rows and distinct line numbers per source file of each input table."""
    def plain(name, df):
        return (df.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("source"), "file_path", "rows",
                        F.lit(0).cast("bigint").alias("bad_rows"), F.col("rows").alias("distinct_lines")))

    def lines(name, df, bad):
        return (df.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_rows"),
            F.count_distinct("line_no").alias("distinct_lines"))
            .select(F.lit(name).alias("source"), "file_path", "rows", "bad_rows", "distinct_lines"))

    csv_bad = (F.col("line_no") != 0) & ~csv_lines.has_fields(F.col("line"), len(schemas.CSV_HEADER))
    return reduce(DataFrame.unionByName, [
        plain("song_records", tables.song_records(spark, root).select("file_path")),
        plain("activity_log", tables.activity_log(spark, root).select("file_path")),
        lines("json_event_lines", tables.json_event_lines(spark, root),
              ~F.coalesce(json_lines.is_json_object(F.col("line")), F.lit(False))),
        lines("csv_event_lines", tables.csv_event_lines(spark, root), F.coalesce(csv_bad, F.lit(True))),
    ])


def file_date(path_col="file_path"):
    """The YYYY-MM-DD date in a daily file name, before '-events'."""
    return F.to_date(F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per daily log file: rows, and rows whose UTC date is before or after the file's date."""
    log = tables.activity_log(spark, root).select("file_path", "ts")
    d = utc_date("ts")
    return (log.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d < file_date()).alias("late_rows"),
        F.count_if(d > file_date()).alias("early_rows"))
        .select("file_path", file_date().alias("file_date"), "rows", "late_rows", "early_rows"))


# Event rules: name and the condition a violating row meets.
def _rules():
    page, auth, uid = F.col("page"), F.col("auth"), F.col("userId")
    return [
        ("play_missing_fields", (page == "NextSong") & (F.col("song").isNull() | F.col("artist").isNull()
                                                        | F.col("length").isNull())),
        ("song_on_other_page", (page != "NextSong") & F.col("song").isNotNull()),
        ("logged_in_without_user", (auth == "Logged In") & (uid == "")),
        ("logged_out_with_user", (auth == "Logged Out") & (uid != "")),
        ("bad_level", ~F.col("level").isin("free", "paid")),
        ("bad_status", ~F.col("status").isin(200, 307, 404)),
        ("bad_method", ~F.col("method").isin("GET", "PUT")),
        ("non_numeric_user", (uid != "") & ~uid.rlike("^[0-9]+$")),
        ("late_in_file", utc_date("ts") < file_date()),
    ]


def log_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each event rule with the smallest violating file, in one pass over the log."""
    log = tables.activity_log(spark, root)
    rules = _rules()
    aggs = []
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"{name}__n"), F.min(F.when(c, F.col("file_path"))).alias(f"{name}__f")]
    aggs += [F.count(F.lit(1)).alias("_rows"),
             F.count_distinct("sessionId", "itemInSession").alias("_positions")]
    one = log.agg(*aggs)
    entries = [F.struct(F.lit(n).alias("rule"), F.col(f"{n}__n").alias("violations"),
                        F.col(f"{n}__f").alias("example_file")) for n, _ in rules]
    entries.append(F.struct(F.lit("repeated_position").alias("rule"),
                            (F.col("_rows") - F.col("_positions")).alias("violations"),
                            F.lit(None).cast("string").alias("example_file")))
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


# ---------------------------------------------------------------- catalog quality

UNMATCHED_COLUMNS = ["song", "artist", "length", "userId"]


def unmatched_songs_report(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Played (song, artist) pairs with no exact catalog match, for curation."""
    plays = clean_plays(spark, root, UNMATCHED_COLUMNS, clean)
    m = match_first(plays, exact_song_keys(tables.song_records(spark, root)))
    return (m.where(F.col("song_id").isNull())
            .groupBy("song", "artist").agg(
                F.count(F.lit(1)).alias("plays"),
                F.count_distinct(F.when(non_empty("userId"), F.col("userId"))).alias("listeners"),
                epoch_to_timestamp(F.min("ts")).alias("first_played")))


def fuzzy_catalog_match(spark: SparkSession, root: str, tolerance: float = 0.5) -> DataFrame:
    """Catalog candidates for unmatched plays: same trimmed, case-folded title and artist,
    duration within half a second. An equi-join on the folded text, then a filter."""
    records = tables.song_records(spark, root)
    plays = filter_plays(tables.activity_log(spark, root)).select("song", "artist", "length").distinct()
    m = match_first(plays, exact_song_keys(records))
    unmatched = m.where(F.col("song_id").isNull()).select("song", "artist", "length")
    cands = first_songs(records).select(
        "song_id", "artist_id", "duration", fold("title").alias("_t"), fold("artist_name").alias("_a"),
        F.floor("duration").alias("_b"))
    # Band join: |duration - length| < tolerance puts floor(duration) in one of the buckets from
    # length - tolerance to length + tolerance, so the join key includes the bucket and a
    # common title meets only candidates of nearby duration.
    plays = unmatched.select("*", fold("song").alias("_ps"), fold("artist").alias("_pa"),
                             F.explode(F.sequence(F.floor(F.col("length") - tolerance),
                                                  F.floor(F.col("length") + tolerance)))
                             .alias("_pb"))
    j = plays.join(cands, [plays["_ps"] == cands["_t"], plays["_pa"] == cands["_a"], plays["_pb"] == cands["_b"]])
    diff = F.abs(F.col("duration") - F.col("length"))
    return j.where(diff < tolerance).select("song", "artist", "length", "song_id", "artist_id",
                                            diff.alias("diff"))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artists credited under more than one name or location in the catalog."""
    r = tables.song_records(spark, root)
    return (r.groupBy("artist_id").agg(
        F.count_distinct("artist_name").alias("names"),
        F.count_distinct("artist_location").alias("locations"),
        F.count_distinct("song_id").alias("songs"))
        .where((F.col("names") > 1) | (F.col("locations") > 1)))


def first_record_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The first record of each catalog file, as a one-record-per-file loader reads it."""
    r = tables.song_records(spark, root)
    cols = [f.name for f in schemas.SONG_RECORD.fields]
    return first_rows(r).select("file_path", *cols)


SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]


def apply_catalog_corrections(songs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrected records: the first corrected record of a song_id replaces the stored row."""
    target = songs.select(*SONG_COLUMNS, F.lit(False).alias("corrected"))
    batch = corrections.select(*SONG_COLUMNS, *ARRIVAL, F.lit(True).alias("corrected"))
    chosen = dedup_by_key(batch, ["song_id"], ARRIVAL).select(*target.columns)
    return upsert_rows(target, chosen, ["song_id"], ["song_id"])


def catalog_corrections_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Songs after merging corrected catalog files ('.v2.json') over the first delivery."""
    r = tables.song_records(spark, root)
    is_fix = F.col("file_path").endswith(".v2.json")
    first = dedup_by_key(r.where(~is_fix), ["song_id"], ARRIVAL).select(*SONG_COLUMNS)
    return apply_catalog_corrections(first, r.where(is_fix))


# ---------------------------------------------------------------- key audit

def star_key_violations(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Null or repeated declared keys in the checked star's users, time and songplays."""
    fact = plays_checked(events, songs)
    users = users_distinct(events)
    time = time_from_fact(fact)
    return reduce(DataFrame.unionByName, [
        find_key_violations(users, ["user_id"], "users", F.col("user_id").cast("string")),
        find_key_violations(time, ["start_time"], "time", F.col("start_time").cast("string")),
        find_key_violations(fact, ["songplay_id"], "songplays", F.col("songplay_id")),
    ])


def key_violations(spark: SparkSession, root: str, limit: int = 256) -> DataFrame:
    """Audit of the checked star's declared primary keys."""
    ev = stage_events(tables.activity_log(spark, root), limit)[0]
    so = stage_songs(tables.song_records(spark, root), limit)[0]
    return star_key_violations(ev, so)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["feed_reconciliation_daily", "star_orphan_keys", "file_manifest", "late_event_report", "log_validation_report",
                         "unmatched_songs_report", "fuzzy_catalog_match", "artist_name_variants",
                         "first_record_per_file", "catalog_corrections_upsert", "key_violations"]

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'

FILE_MANIFEST_SQL = f"""
SELECT 'song_records' AS source, file_path, count(*) AS rows, 0 AS bad_rows, count(*) AS distinct_lines
FROM song_records GROUP BY file_path
UNION ALL
SELECT 'activity_log', file_path, count(*), 0, count(*) FROM activity_log GROUP BY file_path
UNION ALL
SELECT 'json_event_lines', file_path, count(*),
       count(*) FILTER (WHERE NOT CASE WHEN coalesce(json_valid(line), false)
                                    THEN json_type(line) = 'OBJECT' ELSE false END),
       count(DISTINCT line_no)
FROM json_event_lines GROUP BY file_path
UNION ALL
SELECT 'csv_event_lines', file_path, count(*),
       count(*) FILTER (WHERE line_no <> 0 AND NOT regexp_full_match(line, '(?:{_CSV_FIELD},){{16}}{_CSV_FIELD}')),
       count(DISTINCT line_no)
FROM csv_event_lines GROUP BY file_path"""

_FILE_DATE = "CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE)"
_TS_DATE = f"CAST({ms_ts('ts')} AS DATE)"

LATE_EVENT_REPORT_SQL = f"""
SELECT file_path, {_FILE_DATE} AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE {_TS_DATE} < {_FILE_DATE}) AS late_rows,
       count(*) FILTER (WHERE {_TS_DATE} > {_FILE_DATE}) AS early_rows
FROM activity_log GROUP BY file_path"""

_RULES_SQL = [
    ("play_missing_fields", "page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)"),
    ("song_on_other_page", "page <> 'NextSong' AND song IS NOT NULL"),
    ("logged_in_without_user", "auth = 'Logged In' AND userId = ''"),
    ("logged_out_with_user", "auth = 'Logged Out' AND userId <> ''"),
    ("bad_level", "level NOT IN ('free', 'paid')"),
    ("bad_status", "status NOT IN (200, 307, 404)"),
    ("bad_method", "method NOT IN ('GET', 'PUT')"),
    ("non_numeric_user", "userId <> '' AND NOT regexp_full_match(userId, '[0-9]+')"),
    ("late_in_file", f"{_TS_DATE} < {_FILE_DATE}"),
]

LOG_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS rule, count(*) FILTER (WHERE coalesce({c}, false)) AS violations, "
     f"min(file_path) FILTER (WHERE coalesce({c}, false)) AS example_file FROM activity_log"
     for n, c in _RULES_SQL] +
    ["SELECT 'repeated_position', count(*) - count(DISTINCT (sessionId, itemInSession)), NULL "
     "FROM activity_log"])

UNMATCHED_SONGS_REPORT_SQL = f"""
WITH {clean_cte([*UNMATCHED_COLUMNS, "page"])}, {EXACT_KEYS_CTE}
SELECT c.song, c.artist, count(*) AS plays, count(DISTINCT nullif(c.userId, '')) AS listeners,
       {ms_ts('min(c.ts)')} AS first_played
FROM clean c LEFT JOIN exact_keys k ON c.song = k.title AND c.artist = k.name AND c.length = k.duration
WHERE c.page = 'NextSong' AND k.song_id IS NULL
GROUP BY c.song, c.artist"""

FUZZY_CATALOG_MATCH_SQL = f"""
WITH {EXACT_KEYS_CTE},
u AS (SELECT DISTINCT l.song, l.artist, l.length FROM activity_log l
      LEFT JOIN exact_keys k ON l.song = k.title AND l.artist = k.name AND l.length = k.duration
      WHERE l.page = 'NextSong' AND k.song_id IS NULL)
SELECT u.song, u.artist, u.length, s.song_id, s.artist_id, abs(s.duration - u.length) AS diff
FROM u JOIN first_song s
  ON lower(trim(u.song)) = lower(trim(s.title)) AND lower(trim(u.artist)) = lower(trim(s.artist_name))
WHERE abs(s.duration - u.length) < 0.5"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, count(DISTINCT artist_name) AS names, count(DISTINCT artist_location) AS locations,
       count(DISTINCT song_id) AS songs
FROM song_records GROUP BY artist_id
HAVING count(DISTINCT artist_name) > 1 OR count(DISTINCT artist_location) > 1"""

FIRST_RECORD_PER_FILE_SQL = """
SELECT file_path, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_no) AS rn FROM song_records)
WHERE rn = 1"""

CATALOG_CORRECTIONS_UPSERT_SQL = """
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) rn
             FROM song_records WHERE NOT file_path LIKE '%.v2.json') WHERE rn = 1),
two AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) rn
        FROM song_records WHERE file_path LIKE '%.v2.json') WHERE rn = 1)
SELECT song_id, title, artist_id, year, duration, true AS corrected FROM two
UNION ALL
SELECT song_id, title, artist_id, year, duration, false FROM one
WHERE song_id NOT IN (SELECT song_id FROM two)"""

KEY_VIOLATIONS_SQL = f"""
WITH {staged_ctes(256)},
fact AS (
  SELECT md5(CAST(e.session_id AS VARCHAR) || strftime({sec_ts('e.ts')}, '%Y-%m-%d %H:%M:%S')) AS id,
         {sec_ts('e.ts')} AS start_time
  FROM staged_events e LEFT JOIN staged_songs s
    ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
  WHERE e.page = 'NextSong' AND e.user_id IS NOT NULL),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staged_events
          WHERE page = 'NextSong' AND user_id IS NOT NULL)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM users GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM fact
GROUP BY start_time HAVING start_time IS NULL OR count(*) > 1
UNION ALL
SELECT 'songplays', id, count(*) FROM fact GROUP BY id HAVING id IS NULL OR count(*) > 1"""


# ---------------------------------------------------------------- referential audit

def orphan_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: fact rows whose non-null key has no row in that dimension.

    ``dims`` maps a dimension name to (table, key column shared with the fact).
    Each check is a left-anti join of the fact's distinct keys with the
    dimension's keys, then a join back for the row count, so the fact is
    reduced to its keys before it meets the dimension.
    """
    parts = []
    for name, (dim, key) in dims.items():
        keys = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        missing = keys.join(dim.select(key).distinct(), key, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("orphan_keys"),
                                 F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"),
                                 F.min(F.col(key).cast("string")).alias("example_key"))
                     .select(F.lit(name).alias("dimension"), F.lit(key).alias("key_column"),
                             "orphan_keys", F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
                             "example_key"))
    return reduce(DataFrame.unionByName, parts)


def star_orphan_keys(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Songplays whose user, song, artist or time is missing from its dimension.

    Audits the star schema loaded in ``namespace``, or else the first-wins star of the input tables.
    """
    if namespace:
        keys = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}
        return orphan_keys(spark.table(f"{namespace}.songplays"),
                           {name: (spark.table(f"{namespace}.{name}"), key) for name, key in keys.items()})
    log, records = tables.activity_log(spark, root), tables.song_records(spark, root)
    fact = plays_upsert(log, records)
    return orphan_keys(fact, {
        "users": (users_latest_level(log), "user_id"),
        "songs": (songs_first(records), "song_id"),
        "artists": (artists_first(records), "artist_id"),
        "time": (time_millis(log), "start_time"),
    })


STAR_ORPHAN_KEYS_SQL = f"""
WITH {EXACT_KEYS_CTE},
p AS (SELECT * FROM activity_log WHERE page = 'NextSong'),
f AS (SELECT TRY_CAST(nullif(p.userId, '') AS INTEGER) AS user_id, k.song_id, k.artist_id,
             {ms_ts('p.ts')} AS start_time
      FROM p LEFT JOIN exact_keys k ON p.song = k.title AND p.artist = k.name AND p.length = k.duration),
u AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id FROM activity_log
      WHERE page = 'NextSong' AND userId <> ''),
a AS (SELECT DISTINCT artist_id FROM song_records),
t AS (SELECT DISTINCT {ms_ts('ts')} AS start_time FROM activity_log WHERE page = 'NextSong'),
chk AS (
  SELECT 'users' AS dimension, 'user_id' AS key_column, CAST(user_id AS VARCHAR) AS k FROM f
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'songs', 'song_id', song_id FROM f
  WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM first_song)
  UNION ALL SELECT 'artists', 'artist_id', artist_id FROM f
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a)
  UNION ALL SELECT 'time', 'start_time', CAST(start_time AS VARCHAR) FROM f
  WHERE start_time NOT IN (SELECT start_time FROM t)),
d AS (SELECT * FROM (VALUES ('users', 'user_id'), ('songs', 'song_id'), ('artists', 'artist_id'),
                            ('time', 'start_time')) v(dimension, key_column))
SELECT d.dimension, d.key_column, count(DISTINCT chk.k) AS orphan_keys, count(chk.k) AS orphan_rows,
       min(chk.k) AS example_key
FROM d LEFT JOIN chk USING (dimension, key_column) GROUP BY d.dimension, d.key_column"""


# ---------------------------------------------------------------- feed reconciliation

def _daily_feed(events: DataFrame, path_col: str, user_col: str, prefix: str) -> DataFrame:
    return events.groupBy(file_date(path_col).alias("date")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_events"),
        F.count_if(F.col("page") == "NextSong").alias(f"{prefix}_plays"),
        F.count_distinct(F.col(user_col)).alias(f"{prefix}_users"))


def feed_reconciliation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery date: events, plays and distinct users in the CSV export and in the JSON log.

    Dates come from the daily file names, because the export's times are rounded
    to six significant digits. A date missing from one feed shows zeros there,
    so gaps in either delivery stand out.
    """
    csv = parse_csv_events(tables.csv_event_lines(spark, root))[0].select("source_file", "page", "user_id")
    log = tables.activity_log(spark, root).select(
        "file_path", "page", F.when(non_empty("userId"), F.col("userId")).alias("uid"))
    a = _daily_feed(csv, "source_file", "user_id", "csv")
    b = _daily_feed(log, "file_path", "uid", "log")
    cols = ["csv_events", "csv_plays", "csv_users", "log_events", "log_plays", "log_users"]
    return a.join(b, "date", "full_outer").select(
        "date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


FEED_RECONCILIATION_DAILY_SQL = """
WITH csv AS (
  SELECT CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS date,
         line, line_no FROM csv_event_lines WHERE line_no <> 0),
csv_ok AS (
  SELECT date, string_split(regexp_replace(line, '"(?:[^"]|"")*"', 'Q', 'g'), ',') AS f, line FROM csv
  WHERE regexp_full_match(line, '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){16}(?:"(?:[^"]|"")*"|[^,"][^,]*|)')),
c AS (
  SELECT date, count(*) AS csv_events, count(*) FILTER (WHERE f[11] = 'NextSong') AS csv_plays,
         count(DISTINCT TRY_CAST(nullif(f[17], '') AS INTEGER)) AS csv_users
  FROM csv_ok
  WHERE (f[5] = '' OR TRY_CAST(f[5] AS INTEGER) IS NOT NULL) AND (f[7] = '' OR TRY_CAST(f[7] AS DOUBLE) IS NOT NULL)
    AND (f[12] = '' OR TRY_CAST(f[12] AS DOUBLE) IS NOT NULL) AND (f[13] = '' OR TRY_CAST(f[13] AS BIGINT) IS NOT NULL)
    AND (f[15] = '' OR TRY_CAST(f[15] AS INTEGER) IS NOT NULL) AND (f[16] = '' OR TRY_CAST(f[16] AS DOUBLE) IS NOT NULL)
    AND (f[17] = '' OR TRY_CAST(f[17] AS INTEGER) IS NOT NULL)
  GROUP BY date),
l AS (
  SELECT CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS date, count(*) AS log_events,
         count(*) FILTER (WHERE page = 'NextSong') AS log_plays, count(DISTINCT nullif(userId, '')) AS log_users
  FROM activity_log GROUP BY 1)
SELECT date, coalesce(csv_events, 0) AS csv_events, coalesce(csv_plays, 0) AS csv_plays,
       coalesce(csv_users, 0) AS csv_users, coalesce(log_events, 0) AS log_events,
       coalesce(log_plays, 0) AS log_plays, coalesce(log_users, 0) AS log_users
FROM c FULL OUTER JOIN l USING (date)"""
