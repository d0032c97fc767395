"""Exactly-once event table and table-backed aggregates for the JSON log stream."""

from __future__ import annotations

import os
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas
from playmart.functions.text import non_empty, user_id_int
from playmart.functions.time import MS_PER_HOUR, epoch_to_timestamp, floor_div, utc_date
from playmart.sources import json_lines

EVENT_DATE = "event_date"
BATCH = "batch_id"
FIVE_MIN_MS = 300_000


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw JSON lines from Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(schemas.RAW_LINES).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _write_batch(df: DataFrame, path: str, by: list[str]) -> None:
    """Write a batch's rows into partitions keyed by batch id, replacing that batch's earlier output."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


class EventTable:
    """Parsed events, each (file_path, line_no) once, stored by batch and event date.

    A batch's lines are parsed, deduplicated among themselves, and anti-joined
    with earlier batches' rows of the same event dates only (a redelivered line
    carries the same time, so it lands in the same date), which keeps the check
    proportional to the batch rather than to the history.

    ``merge_files`` turns the small files of a date into few large ones. A merge leaves
    the old files alone: it writes new ones and then a list of the folders that hold the
    table up to the last batch. Readers take the newest complete list and the batches
    after it, so they see every event once before, during and after a merge. Run it
    between runs of the stream.
    """

    def __init__(self, root: str):
        self.root = root
        self.events_path = os.path.join(root, "events")
        self.merged_path = os.path.join(root, "merged")
        self.lists_path = os.path.join(root, "merges")
        self.quarantine_path = os.path.join(root, "quarantine")

    def schema(self):
        fields = [("file_path", "string"), ("line_no", "int")] + \
                 [(n, t.simpleString()) for n, t in schemas.EVENT_FIELDS] + \
                 [(EVENT_DATE, "date"), (BATCH, "bigint")]
        return ", ".join(f"`{n}` {t}" for n, t in fields)

    def _last_merge(self, spark: SparkSession) -> tuple[int, int, list]:
        """Number of the newest complete merge, the last batch it covers, and its rows (event_date, folder)."""
        done = sorted((tuple(map(int, name.split("-"))) for name in _names(spark, self.lists_path)), reverse=True)
        for number, batch in done:
            path = os.path.join(self.lists_path, f"{number}-{batch}")
            if path_exists(spark, os.path.join(path, "_SUCCESS")):
                return number, batch, spark.read.parquet(path).collect()  # one or a few for each date
        return 0, -1, []

    def _batches(self, spark: SparkSession) -> list[int]:
        return [int(n.split("=")[1]) for n in _names(spark, self.events_path) if n.startswith(f"{BATCH}=")]

    def _scan(self, spark: SparkSession, columns, dates: list | None = None) -> DataFrame | None:
        """The given columns of all events, or of those on the given dates; None if no file can hold any."""
        _, last, kept = self._last_merge(spark)
        folders = [r["folder"] for r in kept if dates is None or r[EVENT_DATE] in dates]
        folders += [f"events/{BATCH}={b}" for b in self._batches(spark) if b > last]
        parts = []
        for base in (self.events_path, self.merged_path):
            paths = [os.path.join(self.root, f) for f in folders if f.startswith(os.path.basename(base) + "/")]
            if paths:
                rows = spark.read.schema(self.schema()).option("basePath", base).parquet(*paths)
                if dates is not None:
                    known = F.col(EVENT_DATE).isin([d for d in dates if d is not None])
                    rows = rows.where(known | F.col(EVENT_DATE).isNull() if None in dates else known)
                parts.append(rows.select(*columns))
        return reduce(DataFrame.unionAll, parts) if parts else None

    def read(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        """All stored events, or those of the given dates."""
        empty = spark.createDataFrame([], self.schema())
        found = self._scan(spark, empty.columns, dates)
        return empty if found is None else found

    def parse(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """The events among a batch's lines, each line once."""
        parsed = json_lines.parse_events(lines).dropDuplicates(["file_path", "line_no"])
        return parsed.withColumn(EVENT_DATE, utc_date("ts")).withColumn(BATCH, F.lit(batch_id).cast("bigint"))

    def new_events(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Those of a batch's events that no earlier batch has stored."""
        dates = [r[0] for r in parsed.select(EVENT_DATE).distinct().collect()]
        seen = self.read(parsed.sparkSession, dates).where(F.col(BATCH) < batch_id).select("file_path", "line_no")
        return parsed.join(seen, ["file_path", "line_no"], "left_anti")

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's new events (and quarantine its unparsable lines); returns the new events.

        A batch may be a few files, each read by one task. Its lines are dealt out to all
        tasks first, since parsing takes far longer than reading, and are parsed once.
        """
        spark = batch.sparkSession
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        lines = batch.repartition(tasks, "file_path", "line_no").persist()
        parsed = self.parse(lines, batch_id).persist()
        new = self.new_events(parsed, batch_id)
        path = os.path.join(self.root, "_staged", f"batch={batch_id}")
        new.hint("rebalance").write.mode("overwrite").parquet(path)  # a small batch leaves few files
        parsed.unpersist()
        staged = spark.read.schema(new.schema).parquet(path)
        _write_batch(staged, self.events_path, [BATCH, EVENT_DATE])
        bad = json_lines.quarantine_lines(lines).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        _write_batch(bad.select("file_path", "line_no", "line", "reason", BATCH), self.quarantine_path, [BATCH])
        lines.unpersist()
        return staged

    def _folders(self, spark: SparkSession) -> list:
        """For each date and folder: event_date, folder, files, bytes and events."""
        path = F.col("_metadata.file_path")
        rows = self._scan(spark, [EVENT_DATE, path.alias("file"), F.col("_metadata.file_size").alias("bytes")])
        if rows is None:
            return []
        files = rows.groupBy(EVENT_DATE, "file", "bytes").agg(F.count(F.lit(1)).alias("events"))
        folder = F.regexp_extract("file", r"((?:events|merged)/[^/]+/[^/]+)/[^/]+$", 1)
        return files.groupBy(EVENT_DATE, folder.alias("folder")).agg(
            F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("events").alias("events")).collect()

    def merge_files(self, spark: SparkSession, target_bytes: int = 128 << 20) -> DataFrame:
        """Merge each date's files into as few as hold ``target_bytes`` each.

        Only dates that gained files since the last merge, and would end with fewer, are
        written anew. Returns one row per date: event_date, events, files_before and
        files_after.
        """
        before: dict = {}
        for r in self._folders(spark):
            before.setdefault(r[EVENT_DATE], []).append(r)
        wanted = {}
        for date, parts in before.items():
            files, fit = sum(r["files"] for r in parts), -(-sum(r["bytes"] for r in parts) // target_bytes)
            if fit < files and any(r["folder"].startswith("events/") for r in parts):
                wanted[date] = max(1, fit)
        number, last, _ = self._last_merge(spark)
        if wanted:
            number += 1
            # A date's rows are dealt to as many tasks as it gets files.
            part = F.pmod(F.xxhash64("file_path", "line_no"), F.col("_files"))
            sizes = spark.createDataFrame(list(wanted.items()), "_date date, _files int")
            rows = self.read(spark, list(wanted)).join(F.broadcast(sizes), F.col(EVENT_DATE).eqNullSafe(F.col("_date")))
            (rows.withColumn("_part", part).repartition(sum(wanted.values()), EVENT_DATE, "_part")
             .drop("_date", "_files", "_part").write.partitionBy(EVENT_DATE)
             .parquet(os.path.join(self.merged_path, f"run={number}")))
            folders = [(d, f"merged/run={number}/{EVENT_DATE}={d or '__HIVE_DEFAULT_PARTITION__'}") for d in wanted]
            folders += [(d, r["folder"]) for d, parts in before.items() if d not in wanted for r in parts]
            (spark.createDataFrame(folders, f"{EVENT_DATE} date, folder string").coalesce(1)
             .write.parquet(os.path.join(self.lists_path, f"{number}-{max(self._batches(spark), default=last)}")))
        after: dict = {}
        for r in self._folders(spark) if wanted else []:
            after[r[EVENT_DATE]] = after.get(r[EVENT_DATE], 0) + r["files"]
        report = [(d, sum(r["events"] for r in parts), sum(r["files"] for r in parts),
                   after.get(d, sum(r["files"] for r in parts))) for d, parts in before.items()]
        return spark.createDataFrame(report, f"{EVENT_DATE} date, events bigint, files_before bigint, files_after bigint")


# ---------------------------------------------------------------- partial aggregates per batch

def hourly_partials(events: DataFrame) -> dict[str, DataFrame]:
    h = floor_div("ts", MS_PER_HOUR)
    counts = events.where(F.col("ts").isNotNull()).groupBy(h.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("page") == "NextSong").alias("plays"))
    users = (events.where(F.col("ts").isNotNull() & non_empty("userId"))
             .select(h.alias("hour"), "userId").distinct())
    return {"hour_counts": counts, "hour_users": users}


def session_partials(events: DataFrame) -> dict[str, DataFrame]:
    play = F.col("page") == "NextSong"
    s = events.where(F.col("sessionId").isNotNull()).groupBy("sessionId").agg(
        F.min(F.when(non_empty("userId"), user_id_int("userId"))).alias("user_id"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"), F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"), F.sum(F.when(play, F.col("length"))).alias("listen_seconds"))
    return {"sessions": s}


def window_partials(events: DataFrame, size_ms: int = 600_000, slide_ms: int = FIVE_MIN_MS) -> dict[str, DataFrame]:
    """(window start, user, paid) rows: each event falls in size/slide windows."""
    e = events.where(F.col("ts").isNotNull() & non_empty("userId"))
    last = floor_div("ts", slide_ms) * F.lit(slide_ms)
    starts = F.sequence(last - F.lit(size_ms - slide_ms), last, F.lit(slide_ms))
    w = e.select(F.explode(starts).alias("start_ms"), "userId", (F.col("level") == "paid").alias("paid"))
    return {"window_users": w.groupBy("start_ms", "userId").agg(F.max("paid").alias("paid"))}


PARTIALS: dict[str, Callable[[DataFrame], dict[str, DataFrame]]] = {
    "hourly": hourly_partials, "sessions": session_partials, "windows": window_partials}


class PartialStore:
    """Per-batch partial aggregate tables under one root, each partitioned by batch id."""

    def __init__(self, root: str, builders=None):
        self.root = root
        self.builders = builders or PARTIALS

    def apply(self, new_events: DataFrame, batch_id: int) -> None:
        for build in self.builders.values():
            for name, df in build(new_events).items():
                _write_batch(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")),
                             os.path.join(self.root, name), [BATCH])

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The partial rows of all batches; none if no batch had any."""
        nothing = spark.createDataFrame([], schemas.EVENT)
        shapes = {n: df.schema for build in self.builders.values() for n, df in build(nothing).items()}
        return spark.read.schema(shapes[name]).parquet(os.path.join(self.root, name))


# ---------------------------------------------------------------- results

def plays_per_hour(store: PartialStore, spark: SparkSession) -> DataFrame:
    counts = store.read(spark, "hour_counts").groupBy("hour").agg(
        F.sum("events").alias("events"), F.sum("plays").alias("plays"))
    users = store.read(spark, "hour_users").groupBy("hour").agg(F.count_distinct("userId").alias("listeners"))
    return counts.join(users, "hour", "left").select(
        epoch_to_timestamp(F.col("hour") * F.lit(MS_PER_HOUR)).alias("window_start"),
        F.col("events").cast("bigint").alias("events"), F.col("plays").cast("bigint").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"))


def session_summary(store: PartialStore, spark: SparkSession) -> DataFrame:
    s = store.read(spark, "sessions").groupBy("sessionId").agg(
        F.min("user_id").alias("user_id"), F.min("min_ts").alias("lo"), F.max("max_ts").alias("hi"),
        F.sum("events").alias("events"), F.sum("plays").alias("plays"),
        F.sum("listen_seconds").alias("secs"))
    return s.select(F.col("sessionId").alias("session_id"), "user_id",
                    epoch_to_timestamp("lo").alias("start_time"), epoch_to_timestamp("hi").alias("end_time"),
                    F.col("events").cast("bigint").alias("events"), F.col("plays").cast("bigint").alias("plays"),
                    F.coalesce("secs", F.lit(0.0)).alias("listen_seconds"))


def active_users(store: PartialStore, spark: SparkSession) -> DataFrame:
    w = store.read(spark, "window_users").groupBy("start_ms", "userId").agg(F.max("paid").alias("paid"))
    return w.groupBy("start_ms").agg(F.count(F.lit(1)).alias("users"),
                                     F.count_if(F.col("paid")).alias("paid_users")).select(
        epoch_to_timestamp("start_ms").alias("window_start"), "users", "paid_users")


def clean_events(table: EventTable, spark: SparkSession) -> DataFrame:
    e = table.read(spark)
    return e.select("file_path", "line_no", F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), "ts", "page",
                    user_id_int("userId").alias("user_id"), "level", "song", "artist", "length")


# ---------------------------------------------------------------- running the stream

def run_event_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                     files_per_trigger: int | None = None, extra=None,
                     stop_after_batches: int | None = None, merge_every: int | None = None) -> StreamingQuery:
    """Process every landed file once (availableNow) into the event table and partial aggregates.

    ``extra(new_events, batch_id)`` runs after each batch's events are stored.
    ``stop_after_batches`` ends the run early (used to exercise restarts). With
    ``merge_every`` the event table's files are merged after so many batches, so that
    later batches don't read ever more small files.
    """
    table = EventTable(state_root)
    store = PartialStore(os.path.join(state_root, "partials"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and batch_id >= stop_after_batches:
            raise _StopRun()
        new = table.apply(batch, batch_id)
        store.apply(new, batch_id)
        if extra is not None:
            extra(new, batch_id)
        if merge_every and (batch_id + 1) % merge_every == 0:
            table.merge_files(batch.sparkSession)

    q = (line_stream(spark, landing, files_per_trigger).writeStream
         .foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    try:
        q.awaitTermination()
    except Exception as exc:
        if stop_after_batches is None or "_StopRun" not in str(exc):
            raise
    return q


class _StopRun(Exception):
    pass
