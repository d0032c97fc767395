"""Incremental ingest: apply arriving JSON log files to the merge-loaded star schema.

Each micro-batch's new events (exactly once per line) are merged by the same steps as a
batch load, into the same tables. A batch that is applied again after a stop adds
nothing twice, and an event that arrives late cannot undo a newer level.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.jobs import merge_log
from playmart.streaming.events import BATCH, EVENT_DATE, run_event_stream


def added_plays(spark: SparkSession, namespace: str, checkpoint: str) -> DataFrame:
    """The songplays rows that the stream with this checkpoint has added."""
    plays = spark.table(f"{namespace}.songplays")
    loads = spark.table(f"{namespace}.songplay_loads").where(F.col("load").startswith(checkpoint + "/"))
    paths = [r["path"] for r in loads.select("path").collect()]  # one for each micro-batch
    return spark.read.schema(plays.schema).parquet(*paths) if paths else plays.where(F.lit(False))


def ingest_incremental(spark: SparkSession, landing: str, namespace: str, location: str,
                       checkpoint: str, files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None, merge_every: int | None = 10) -> DataFrame:
    """Stream landed log files into the star schema; returns all plays the stream has added.

    The files of stored events are merged after every ``merge_every`` batches.
    """

    def apply(events: DataFrame, batch_id: int) -> None:
        merge_log(events.sparkSession, events.drop("line_no", BATCH, EVENT_DATE), namespace, location,
                  load=f"{checkpoint}/{batch_id}")

    run_event_stream(spark, landing, os.path.join(location, "stream_state"), checkpoint,
                     files_per_trigger=files_per_trigger, extra=apply, stop_after_batches=stop_after_batches,
                     merge_every=merge_every)
    # The stream ran in its own session; drop this session's cached file listings.
    for t in spark.catalog.listTables(namespace):
        spark.catalog.refreshTable(f"{namespace}.{t.name}")
    return added_plays(spark, namespace, checkpoint)
