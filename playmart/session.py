"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without a checkpoint setting keeps its scratch folder.
LOCAL_ROOT_CONF = "playmart.local.workdir"


def build_session(app_name: str = "playmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on; the cluster manager supplies the master."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``. A local session without the setting gets
    a fresh temporary folder, recorded back into the session; a cluster session
    without it is a configuration error, since executors need a shared path.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="playmart-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None in a store that only Spark reaches."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size of the files under ``paths``, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def size_shuffles(spark: SparkSession, paths, partition_bytes: int = 256 << 20,
                  expansion: float = 3.0) -> int:
    """Set shuffle partitions so each holds about ``partition_bytes`` of the given input.

    Compressed Parquet grows when decoded, hence ``expansion``. Adaptive
    execution still merges partitions that turn out small and splits skewed
    ones; this sets the ceiling it starts from. Returns the partition count.
    """
    size = input_bytes(spark, paths)
    n = max(spark.sparkContext.defaultParallelism, int(size * expansion // partition_bytes) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(partition_bytes, 256 << 20)))
    return n
