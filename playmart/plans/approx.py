"""Approximate aggregates that stay cheap over the full log.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial sketches built on every executor, so a hot key
never gathers its rows in one place. Heavy hitters are counted exactly with
map-side partial counts (well inside the allowed error), kept at or above the
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import non_empty
from playmart.functions.time import utc_date
from playmart.operators.relational import filter_plays
from playmart.sources import tables


def approx_distinct_listeners_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty users per UTC day (relative standard deviation ``rsd``)."""
    log = tables.activity_log(spark, root).select("ts", "userId")
    return log.groupBy(utc_date("ts").alias("date")).agg(
        F.approx_count_distinct(F.when(non_empty("userId"), F.col("userId")), rsd)
        .cast("double").alias("listeners_estimate"))


def approx_length_quantiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of play length per level (rank error 1/accuracy)."""
    plays = filter_plays(tables.activity_log(spark, root)).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(q.alias("q")).select(
        "level", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_heavy_hitter_songs(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays, with their play counts.

    Partial counts are combined on each executor before the shuffle, so the
    exchange carries one row per pair per task. The threshold needs the total
    number of plays, read first as one scalar.
    """
    plays = filter_plays(tables.activity_log(spark, root)).select("song", "artist")
    total = plays.count()
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= F.lit(total * share))
            .select("song", "artist", F.col("n").cast("double").alias("plays_estimate")))
