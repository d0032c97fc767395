"""Readers for the raw files the tables come from: JSON song files, JSON-lines logs and CSV exports.

Every reader takes a path or glob on any Hadoop-supported file system and
declares its schema, so files are never scanned twice for inference. The
source file of each row is kept from the scan's file metadata, which is what
'arrival order' (file, then position) is built on.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart import schemas
from playmart.sources.csv_lines import CSV_READ
from playmart.sources.json_lines import extract_by_paths, is_json_object, quarantine_lines


def with_source(df: DataFrame, name: str = "file_path") -> DataFrame:
    """Add the path of the file each row was read from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def scan_json_glob(spark: SparkSession, pattern: str, schema=None) -> DataFrame:
    """JSON records under a fixed-depth glob such as ``song_data/*/*/*/*.json``."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(pattern)


def scan_json_tree(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``; other files are ignored."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """The catalog from its JSON files, with each record's file and position in the file.

    Song files hold one JSON object per line; the position counts records within
    a file in the order the scan returns them.
    """
    df = with_source(scan_json_tree(spark, root, schemas.SONG_RECORD))
    pos = F.row_number().over(Window.partitionBy("file_path").orderBy(F.monotonically_increasing_id())) - 1
    return df.withColumn("record_no", pos.cast("int"))


def stage_json_auto(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Bulk-load JSON by matching keys to column names: extra keys ignored, missing keys null.

    A line that is no JSON object, or a value that does not fit its column, fails the load.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in columns)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def stage_json_paths(spark: SparkSession, path: str, paths: Sequence[str],
                     columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Bulk-load JSON lines so that the i-th JSONPath fills the i-th column.

    Lines that are no JSON object are left out; ``malformed_json_lines`` returns them.
    """
    lines = _text_lines(spark, path)
    return extract_by_paths(lines.where(is_json_object(F.col("line"))), "line", paths, columns).drop("line")


def malformed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of JSON-lines files that hold no JSON object, with their file and a reason."""
    return quarantine_lines(_text_lines(spark, path))


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return with_source(spark.read.text(path).withColumnRenamed("value", "line"))


def scan_csv_dir(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """A folder of UTF-8 CSV files with one header each; quoted fields keep commas and doubled quotes."""
    cols = columns or [(n, "string") for n in schemas.CSV_HEADER]
    schema = ", ".join(f"`{n}` {t}" for n, t in cols)
    return with_source(spark.read.options(**CSV_READ).option("header", "true").schema(schema).csv(path))


EXTRACT_SCHEMA = ("artist string, firstName string, gender string, itemInSession int, lastName string, "
                  "length double, level string, location string, sessionId int, song string, userId int")


def scan_csv_typed(spark: SparkSession, path: str, schema: str = EXTRACT_SCHEMA) -> DataFrame:
    """Read a fully quoted extract back with typed ids and lengths; a malformed row fails the read."""
    return (spark.read.options(**CSV_READ).option("header", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def file_manifest_of(df: DataFrame) -> DataFrame:
    """Rows per source file of a scan."""
    return with_source(df, "_file").groupBy(F.col("_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"))
