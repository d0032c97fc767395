"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task; with a user holding a tenth of all events, that task would hold a tenth of
the data. Here each key's ordered rows are cut into buckets by a caller-chosen
expression that is non-decreasing in the order (for example the minute of the
event time). Rows are scanned within (key, bucket); a small summary with one row
per (key, bucket) carries values across bucket borders. The summary has at most
one row per bucket for a key, a bound set by the bucket width, not by the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import work_root


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 lag: Sequence[str] = (), lead: Sequence[str] = (),
                 running_max: Sequence[str] = (), ordinal: str | None = None) -> DataFrame:
    """Add scan columns over each key's rows in ``order``.

    For every column ``c`` in ``lag`` adds ``prev_c``, the value on the previous row
    of the key (null on its first row); in ``lead`` adds ``next_c``; in
    ``running_max`` adds ``max_c``, the maximum of ``c`` over the rows up to and
    including this one. ``ordinal`` names a 1-based row number within the key.
    ``bucket`` must never decrease along ``order`` within a key, and ``order``
    should identify rows (ties are broken by nothing in particular).
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    wb = Window.partitionBy(*keys, b).orderBy(*order_cols)
    wb_run = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_rn", F.row_number().over(wb))
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, b)))
    for c in lag:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(wb))
    for c in lead:
        rows = rows.withColumn(f"next_{c}", F.lead(c).over(wb))
    for c in running_max:
        rows = rows.withColumn(f"max_{c}", F.max(c).over(wb_run))

    okey = F.struct(*order_cols)
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if lag:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag]), okey).alias("_last"))
    if lead:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in lead]), okey).alias("_first"))
    for c in running_max:
        aggs.append(F.max(c).alias(f"_bmax_{c}"))
    # Built from the scanned rows, which are already partitioned by (key, bucket):
    # no new shuffle, and the rows' exchange is shared with the join below.
    summary = rows.groupBy(*keys, b).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(b)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")]
    if lag:
        carry.append(F.lag("_last").over(wk).alias("_carry_last"))
    if lead:
        carry.append(F.lead("_first").over(wk).alias("_carry_first"))
    for c in running_max:
        carry.append(F.max(f"_bmax_{c}").over(before).alias(f"_carry_max_{c}"))
    summary = summary.select(*keys, b, *carry)

    out = rows.join(summary, on=[*keys, b], how="inner")
    for c in lag:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_carry_last")[c])
                             .otherwise(F.col(f"prev_{c}")))
    for c in lead:
        out = out.withColumn(f"next_{c}", F.when(F.col("_rn") == F.col("_n"), F.col("_carry_first")[c])
                             .otherwise(F.col(f"next_{c}")))
    for c in running_max:
        out = out.withColumn(f"max_{c}", F.greatest(F.col(f"max_{c}"), F.col(f"_carry_max_{c}")))
    if ordinal:
        out = out.withColumn(ordinal, F.col("_offset") + F.col("_rn"))
    drop = [b, "_rn", "_n", "_offset", "_carry_last", "_carry_first"] + \
        [f"_carry_max_{c}" for c in running_max]
    return out.drop(*[c for c in drop if c in out.columns])


def sequence_id(df: DataFrame, name: str, order: Sequence, start: int = 1) -> DataFrame:
    """Dense ids ``start, start + 1, ...`` over the whole table in ``order``; nulls come first.

    A global row_number would run in one task. Instead the rows are divided by ranges
    of the full order, so a burst at one time is split as well, and sorted within each
    range. A row's id is its position there plus the rows of all earlier ranges, of
    which there are as many as shuffle partitions. The sorted rows are checkpointed,
    since ids must not change if a range were drawn anew. Appends pass the stored
    maximum plus one as ``start``.
    """
    spark = df.sparkSession
    work_root(spark)
    order_cols = [_col(c) for c in order]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Within each partition this id counts up from the partition's number times 2 ** 33.
    rows = (df.repartitionByRange(ranges, *order_cols).sortWithinPartitions(*order_cols)
            .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", 33)
    counts = rows.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = rows.withColumn("_range", part).join(F.broadcast(offsets), "_range")
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return out.withColumn(name, F.col("_offset") + place + F.lit(int(start))).drop("_range", "_place", "_offset")
