"""Writers: Parquet, partitioned Parquet, quoted CSV, keyed tables, inserts and JDBC."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from itertools import groupby
from typing import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import mounted_path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """An unpartitioned Parquet dataset; by default fails if the path exists."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists",
                      spread: Sequence[str] = (), tasks: int | None = None) -> None:
    """A Parquet dataset partitioned by ``by``.

    Rows are range-partitioned on ``by`` plus ``spread`` columns before writing, so
    each task writes few partition folders and a large partition value is split
    over several tasks instead of landing in one. The task count is explicit
    (by default the session's shuffle partitions): adaptive execution would
    otherwise merge small inputs into one task that writes every folder alone.
    """
    cols = [*by, *spread]
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *[F.col(c) for c in cols])
       .sortWithinPartitions(*cols)
       .write.mode(mode).partitionBy(*by).parquet(path))


NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
NOT_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_many_folders(df: DataFrame, path: str, by: Sequence[str], spread: Sequence[str] = ()) -> int:
    """A Parquet dataset partitioned by ``by``, for nearly as many folders as rows; returns the rows written.

    The layout is that of ``write_partitioned``. On a local or mounted disk, Hadoop starts
    processes for each new file and folder, which takes far longer than the rows do, so tasks
    write their folders with Arrow there. All folders appear at once, when the last task is
    done. Other stores get Spark's writer. Fails if the path exists.
    """
    spark = df.sparkSession
    target = mounted_path(spark, path)
    if target is None:
        write_partitioned(df, path, by, spread=spread)
        return spark.read.schema(df.schema).parquet(path).count()
    if os.path.exists(target):
        raise AnalysisException(f"[PATH_ALREADY_EXISTS] Path {path} already exists.")
    unfinished = os.path.join(os.path.dirname(target), f"_{os.path.basename(target)}-{uuid.uuid4().hex[:12]}")
    stored = [c for c in df.columns if c not in by]

    def folder_of(values: Sequence[str]) -> str:  # named as Spark names the folders of partition values
        names = [[NOT_IN_FOLDER_NAMES.sub(lambda m: f"%{ord(m[0]):02X}", text) for text in pair] for pair in zip(by, values)]
        return os.path.join(unfinished, *map("=".join, names))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        # A task that runs again replaces its files; what an attempt has not finished stays hidden from readers.
        done, part = f"part-{task.partitionId():05d}.snappy.parquet", f".part-{task.taskAttemptId()}"
        rows, current, folder, writer = 0, None, "", None

        def finish() -> None:
            if writer:
                writer.close()
                os.replace(os.path.join(folder, part), os.path.join(folder, done))

        for batch in batches:
            data, start = batch.select(stored), 0
            for values, run in groupby(zip(*(batch.column(c).to_pylist() for c in by))):
                if values != current:
                    finish()
                    current, folder = values, folder_of(values)
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(os.path.join(folder, part), data.schema, store_schema=False)
                n = sum(1 for _ in run)
                writer.write_batch(data.slice(start, n))
                start += n
            rows += start
        finish()
        yield pa.record_batch({"rows": pa.array([rows], pa.int64())})

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = df.withColumns({c: F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(NO_VALUE)) for c in by})
    os.makedirs(unfinished)
    try:
        rows = (named.repartitionByRange(n, *by, *spread).sortWithinPartitions(*by, *spread)
                .mapInArrow(write, "rows bigint").agg(F.sum("rows")).first()[0])
        open(os.path.join(unfinished, "_SUCCESS"), "w").close()
        os.rename(unfinished, target)
    except BaseException:
        shutil.rmtree(unfinished, ignore_errors=True)
        raise
    return rows or 0


CSV_QUOTED = {"header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "encoding": "UTF-8"}


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header, every field quoted and quotes doubled; spaces are kept."""
    df.write.mode(mode).options(**CSV_QUOTED).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a dataset written by ``write_csv_quoted``."""
    return (spark.read.options(**{k: v for k, v in CSV_QUOTED.items() if k != "quoteAll"})
            .option("mode", "FAILFAST").schema(schema).csv(path))


def insert_select(df: DataFrame, table: str, columns: Sequence[str] | None = None,
                  overwrite: bool = False) -> None:
    """Insert a result into an existing table by position.

    ``columns`` names the target columns the result fills, in order; the other
    target columns get nulls of their type.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    names = list(columns) if columns else [f.name for f in target.fields]
    src = dict(zip(names, df.columns))
    aligned = df.select(*[
        (F.col(src[f.name]) if f.name in src else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])
    aligned.write.insertInto(table, overwrite=overwrite)


def write_keyed_table(df: DataFrame, table: str, path: str, partition_key: Sequence[str],
                      clustering: Sequence[str], tasks: int | None = None) -> None:
    """A table laid out for lookups: files in full-key order, each a contiguous key range.

    Rows are range-partitioned on (partition key, clustering key) and sorted, so
    a lookup by partition key touches only the files and row groups whose
    min/max statistics hold the key (pushed-down filters), and a very large key
    is split over several files instead of one task.
    """
    spark = df.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_key, *clustering]
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
       .write.mode("overwrite").option("path", path).saveAsTable(table))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Deliver a table to a relational database in batches, in parallel per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
