"""Readers for the input tables kept as Parquet under one root folder.

Each reader declares its schema, so a scan never infers types and a projection
of a few columns reads only those columns from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def song_records(spark: SparkSession, root: str) -> DataFrame:
    """The catalog: one row per song record read from the catalog's JSON files."""
    return read_table(spark, root, "song_records", schemas.SONG_RECORDS)


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """The activity log: one row per page event, with the daily file it came from."""
    return read_table(spark, root, "activity_log", schemas.ACTIVITY_LOG)


def json_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON log lines with their file and position."""
    return read_table(spark, root, "json_event_lines", schemas.RAW_LINES)


def csv_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the daily CSV export with their file and position."""
    return read_table(spark, root, "csv_event_lines", schemas.RAW_LINES)


def log_jsonpaths(spark: SparkSession, root: str) -> DataFrame:
    """The JSONPath file mapping staging column positions to JSON keys."""
    return read_table(spark, root, "log_jsonpaths", schemas.JSONPATHS)
