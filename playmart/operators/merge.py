"""Keyed merges of a batch into a stored table.

Each returns the full merged table as a DataFrame; the caller writes it to a new
location and swaps it in, since a Parquet path cannot be overwritten while it is
being read. Every merge is a join on the keys, so it shuffles once per side and
never collects keys to the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.relational import dedup_by_key


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Rows of ``batch`` to add under ON CONFLICT DO NOTHING.

    The stored row wins over the batch, and within the batch the first row in
    ``order`` wins. Returns only the new rows, so the caller can append them.
    """
    first = dedup_by_key(batch, keys, order).select(*target.columns)
    return first.join(target.select(*keys), on=list(keys), how="left_anti")


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """ON CONFLICT DO UPDATE for the ``update`` columns.

    Per key, the batch contributes its last value in ``order`` of each update
    column (a later null replaces a value) and its first value of the other
    columns. A stored key keeps its other columns and takes the batch's update
    columns; a new key takes the batch row. Returns the whole merged table.
    """
    keys = list(keys)
    okey = F.struct(*[F.col(c) for c in order])
    others = [c for c in target.columns if c not in keys and c not in update]
    reduced = batch.groupBy(*keys).agg(
        *[F.max_by(F.col(c), okey).alias(c) for c in update],
        *[F.min_by(F.col(c), okey).alias(c) for c in others])
    marked = reduced.withColumn("_hit", F.lit(True)).alias("b")
    stored = target.withColumn("_t_hit", F.lit(True)).alias("t")
    j = stored.join(marked, on=keys, how="full_outer")
    in_t = F.col("_t_hit").isNotNull()
    hit = F.col("_hit").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(hit, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*out)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence,
                keep: str = "last") -> DataFrame:
    """Whole-row replacement by key: the batch row (last in ``order``) replaces the stored one."""
    chosen = dedup_by_key(batch, keys, order, keep=keep).select(*target.columns)
    kept = target.join(chosen.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(chosen)
