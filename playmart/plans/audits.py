"""Audits of the inputs before and after a load: columns, text encoding, lost events and shared accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import non_empty, user_id_int
from playmart.functions.time import MS_PER_HOUR, epoch_to_timestamp, floor_div
from playmart.operators.relational import filter_plays
from playmart.plans.plays import FEEDS_CTE, feed_events
from playmart.sources import tables

# ---------------------------------------------------------------- columns

def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, empty texts, different values, longest text in bytes, least and greatest number.

    Values are counted per column and value first, combined before the shuffle, so a
    value that most rows share is one row by then.
    """
    texts = [c for c, t in table.dtypes if t == "string"]
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])).alias("cell"))
    values = cells.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    text, number = F.col("column_name").isin(texts), F.when(~F.col("column_name").isin(texts), F.col("value").cast("double"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empty"),
        F.count("value").alias("distinct_count"), F.max(F.octet_length("value")).alias("longest"),
        F.min(number).alias("smallest"), F.max(number).alias("largest"))
    return counts.select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
                         F.when(text, F.col("empty")).alias("empty_count"), "distinct_count",
                         F.when(text, F.col("longest")).alias("longest_bytes"), "smallest", "largest")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """What the staging tables can declare for each column of the catalog and the log."""
    return profile_columns(tables.song_records(spark, root), "song_records").unionByName(
        profile_columns(tables.activity_log(spark, root), "activity_log"))


# ---------------------------------------------------------------- text encoding

def repair_encoding(text: Column) -> Column:
    """Text with UTF-8 that was read as Latin-1 put right; other text is unchanged.

    The text is cut into runs of characters from U+0080 to U+00FF and what lies between.
    A run whose characters, taken as bytes, are valid UTF-8 becomes what they encode.
    """
    runs = F.regexp_extract_all(text, F.lit(r"([\x{80}-\x{FF}]+|[^\x{80}-\x{FF}]+)"), F.lit(1))

    def repaired(run: Column) -> Column:
        read = F.encode(run, "ISO-8859-1").cast("string")
        return F.when(run.rlike(r"^[\x{80}-\x{FF}]") & F.is_valid_utf8(read), read).otherwise(run)

    return F.array_join(F.transform(runs, repaired), "")


def mis_encoded_text(spark: SparkSession, root: str) -> DataFrame:
    """Garbled artist names and song titles with their repair, and the catalog records and plays that hold them."""
    def texts(table: DataFrame, artist: str, title: str, catalog: int) -> DataFrame:
        both = F.array(F.struct(F.lit("artist").alias("field"), F.col(artist).alias("text")),
                       F.struct(F.lit("title").alias("field"), F.col(title).alias("text")))
        return table.select(F.explode(both).alias("t")).select("t.*", F.lit(catalog).alias("catalog")).where(
            F.col("text").rlike(r"[\x{80}-\x{FF}]"))

    found = texts(tables.song_records(spark, root), "artist_name", "title", 1).unionByName(
        texts(filter_plays(tables.activity_log(spark, root)), "artist", "song", 0))
    return (found.groupBy("field", "text").agg(F.sum("catalog").alias("catalog_rows"),
                                               F.sum(1 - F.col("catalog")).alias("plays"))
            .withColumn("repaired_text", repair_encoding(F.col("text"))).where("repaired_text <> text")
            .select("field", "text", "repaired_text", "catalog_rows", "plays"))


# ---------------------------------------------------------------- lost events

def lost_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with holes in their event numbers, for each feed by itself.

    Every event also asks for the number after its own, and every session for number 0.
    A number asked for but not held, below the session's largest, starts a hole. So the
    rows of a long session are spread by number, and no window over a session is needed.
    """
    held = feed_events(spark, root).where("session_id is not null and item_in_session >= 0").select(
        "feed", "session_id", "item_in_session")
    asked = F.explode(F.array(F.struct(F.col("item_in_session").alias("item"), F.lit(True).alias("held")),
                              F.struct((F.col("item_in_session") + 1).alias("item"), F.lit(False).alias("held")),
                              F.struct(F.lit(0).alias("item"), F.lit(False).alias("held"))))
    numbers = (held.select("feed", "session_id", asked.alias("a")).groupBy("feed", "session_id", "a.item")
               .agg(F.max("a.held").alias("held")))
    sessions = numbers.groupBy("feed", "session_id").agg(
        F.count_if("held").alias("events"), F.max(F.when(F.col("held"), F.col("item"))).alias("last"),
        F.min(F.when(~F.col("held"), F.col("item"))).alias("first_lost"))
    return sessions.withColumn("lost_events", F.col("last") + 1 - F.col("events")).where("lost_events > 0").select(
        "feed", "session_id", "events", "lost_events", F.col("first_lost").cast("int").alias("first_lost"))


# ---------------------------------------------------------------- shared accounts

def overlaps(spans: DataFrame) -> DataFrame:
    """Per user, how the spans (user_id, low, high; in milliseconds, ends included) lie over each other.

    Openings and closings are counted per day first and carried on from day to day, so the
    spans of one busy user are spread over tasks.
    """
    day = lambda c: floor_div(c, 24 * MS_PER_HOUR)
    marks = spans.select("user_id", F.explode(F.array(
        F.struct(F.col("low").alias("t"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("high").alias("t"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("m"))
    marks = marks.groupBy("user_id", day("m.t").alias("day"), F.col("m.t").alias("t")).agg(
        F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
    days = marks.groupBy("user_id", "day").agg(F.sum(F.col("opened") - F.col("closed")).alias("change"), F.min("t").alias("first"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day", (F.sum("change").over(by_day) - F.col("change")).alias("carried"),
                       F.lead("first").over(by_day).alias("later"))
    by_time = Window.partitionBy("user_id", "day").orderBy("t")
    marks = marks.join(days, ["user_id", "day"]).withColumn(
        "after", F.col("carried") + F.sum(F.col("opened") - F.col("closed")).over(by_time))
    # At its own millisecond a closing span still counts as open.
    open_now = F.col("after") + F.col("closed")
    until = F.coalesce(F.lead("t").over(by_time), "later")
    marks = marks.select("user_id", "t", open_now.alias("open"), F.when(F.col("after") > 1, until - F.col("t")).alias("shared"))
    return marks.groupBy("user_id").agg(
        F.max("open").alias("most_at_once"), F.min(F.when(F.col("open") > 1, F.col("t"))).alias("first"),
        (F.coalesce(F.sum("shared"), F.lit(0)) / 1000).alias("overlap_seconds")).where("most_at_once > 1")


def shared_account_report(spark: SparkSession, root: str) -> DataFrame:
    """Users with several sessions open at once: how many, since when and for how long."""
    log = tables.activity_log(spark, root).where(non_empty("userId"))
    spans = log.groupBy(user_id_int("userId").alias("user_id"), "sessionId").agg(
        F.min("ts").alias("low"), F.max("ts").alias("high")).where("user_id is not null")
    by_start = Window.partitionBy("user_id").orderBy("low", "high", "sessionId")
    latest = F.max("high").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    touches = F.coalesce(F.col("low") <= latest, F.lit(False)) | F.coalesce(F.lead("low").over(by_start) <= F.col("high"), F.lit(False))
    counts = spans.withColumn("touches", touches).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("touches").alias("overlapping_sessions"))
    return overlaps(spans).join(counts, "user_id").select(
        "user_id", "sessions", "overlapping_sessions", "most_at_once", epoch_to_timestamp("first").alias("first_overlap"),
        "overlap_seconds")


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["column_profile", "lost_event_report", "shared_account_report"]


def _profile_sql(table: str, texts: list[str], numbers: list[str]) -> str:
    def row(c: str, text: bool) -> str:
        return f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       {f"count(*) FILTER (WHERE {c} = '')" if text else "CAST(NULL AS BIGINT)"} AS empty_count,
       count(DISTINCT {c}) AS distinct_count, {f"max(octet_length(encode({c})))" if text else "NULL"} AS longest_bytes,
       {"NULL" if text else f"CAST(min({c}) AS DOUBLE)"} AS smallest,
       {"NULL" if text else f"CAST(max({c}) AS DOUBLE)"} AS largest FROM {table}"""
    return " UNION ALL ".join([row(c, True) for c in texts] + [row(c, False) for c in numbers])


COLUMN_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("song_records", ["artist_id", "artist_location", "artist_name", "song_id", "title", "file_path"],
                 ["num_songs", "artist_latitude", "artist_longitude", "duration", "year", "record_no"]),
    _profile_sql("activity_log", ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page",
                                  "song", "userAgent", "userId", "file_path"],
                 ["itemInSession", "length", "registration", "sessionId", "status", "ts"])])

LOST_EVENT_REPORT_SQL = f"""
WITH {FEEDS_CTE},
d AS (SELECT DISTINCT feed, session_id, item_in_session AS item FROM feeds WHERE session_id IS NOT NULL AND item_in_session >= 0),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, session_id ORDER BY item) - 1 AS place FROM d)
SELECT feed, session_id, count(*) AS events, max(item) + 1 - count(*) AS lost_events,
       min(place) FILTER (WHERE item > place) AS first_lost
FROM r GROUP BY feed, session_id HAVING max(item) + 1 > count(*)"""

SHARED_ACCOUNT_REPORT_SQL = """
WITH s AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS id, min(ts) AS low, max(ts) AS high
  FROM activity_log WHERE userId <> '' GROUP BY ALL),
points AS (SELECT DISTINCT user_id, t FROM (SELECT user_id, low AS t FROM s UNION ALL SELECT user_id, high FROM s)),
steps AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS until FROM points),
open AS (
  SELECT p.user_id, p.t, p.until, count(*) AS n, count(*) FILTER (WHERE s.high > p.t) AS beyond
  FROM steps p JOIN s ON s.user_id = p.user_id AND p.t BETWEEN s.low AND s.high GROUP BY ALL),
pairs AS (SELECT DISTINCT a.user_id, a.id FROM s a JOIN s b
          ON a.user_id = b.user_id AND a.id <> b.id AND a.low <= b.high AND b.low <= a.high)
SELECT user_id, (SELECT count(*) FROM s WHERE s.user_id = open.user_id) AS sessions,
       (SELECT count(*) FROM pairs WHERE pairs.user_id = open.user_id) AS overlapping_sessions, max(n) AS most_at_once,
       make_timestamp(min(t) FILTER (WHERE n > 1) * 1000) AS first_overlap,
       coalesce(sum(until - t) FILTER (WHERE beyond > 1), 0) / 1000.0 AS overlap_seconds
FROM open GROUP BY user_id HAVING max(n) > 1"""
