"""The event archive: one row per session position, stored by event date and extended by later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.operators.sinks import write_partitioned
from playmart.plans.events import EVENT_DATE, POSITION, clean_events, write_clean_event_log
from playmart.plans.sql_common import CLEAN_EVENTS_CTE, JSON_EVENTS_CTE
from playmart.session import fresh_path
from playmart.sources import json_lines, tables


def _events_per_date(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy(F.col(EVENT_DATE).cast("date").alias(EVENT_DATE)).agg(
        F.count(F.lit(1)).alias("n"))


def merge_events(spark: SparkSession, arrivals: DataFrame, path: str) -> DataFrame:
    """Add events whose session position the archive at ``path`` lacks, each to its own event date.

    Of several arrivals at one position the earliest counts; those without a position or
    a time are left out. Dates that gain events get further files, and no file of any
    date is changed, so merging the same events again, also after a failure, adds only
    what is missing. Returns rows_before, rows_added and rows_after for each date.
    """
    work = fresh_path(spark, "archive-merge")
    placed = arrivals.where(" and ".join(f"{c} is not null" for c in [*POSITION, "ts"]))
    clean_events(placed).withColumn(EVENT_DATE, utc_date("ts")).write.parquet(f"{work}/arrivals")
    batch = spark.read.parquet(f"{work}/arrivals")
    _events_per_date(spark, path).write.parquet(f"{work}/before")

    archive = spark.read.parquet(path)
    # Session numbers grow with time: their range lets the scan pass over most old files.
    low, high = batch.agg(F.min("sessionId"), F.max("sessionId")).first()
    stored = archive.where(F.col("sessionId").between(low, high)).select(*POSITION)
    new = batch.join(stored, POSITION, "left_anti").select(*archive.columns)
    write_partitioned(new, path, [EVENT_DATE], mode="append", spread=POSITION)

    before = spark.read.parquet(f"{work}/before").withColumnRenamed("n", "rows_before")
    counts = _events_per_date(spark, path).join(before, EVENT_DATE, "left").select(
        EVENT_DATE, F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        (F.col("n") - F.coalesce("rows_before", F.lit(0))).alias("rows_added"), F.col("n").alias("rows_after"))
    counts.write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def event_archive_merge(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the raw log files into the event archive at ``path``; without one, the cleaned log starts it."""
    if path is None:
        path = fresh_path(spark, "event-archive")
        write_clean_event_log(spark, root, path)
    return merge_events(spark, json_lines.parse_events(tables.json_event_lines(spark, root)).drop("line_no"), path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["event_archive_merge"]

EVENT_ARCHIVE_MERGE_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {JSON_EVENTS_CTE},
arrived AS (
  SELECT session_id, item_in_session, min(ts) AS ts FROM json_events
  WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
rows AS (
  SELECT ts, 1 AS old FROM clean
  UNION ALL
  SELECT ts, 0 FROM arrived a
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.sessionId = a.session_id AND c.itemInSession = a.item_in_session))
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, CAST(sum(old) AS BIGINT) AS rows_before,
       CAST(sum(1 - old) AS BIGINT) AS rows_added, count(*) AS rows_after
FROM rows GROUP BY 1"""
