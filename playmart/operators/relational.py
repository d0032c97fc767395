"""Projections, filters, deduplication, counts, ordering and unions."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, mapping: Mapping[str, object] | Sequence) -> DataFrame:
    """Pick, rename and derive columns.

    ``mapping`` maps each output name to a source: a column name, a 0-based
    position in ``df`` or a Column expression. Later entries may refer to earlier
    output names (an alias reused in the same select).
    """
    if not isinstance(mapping, Mapping):
        mapping = {c: c for c in mapping}
    out = df
    names = df.columns
    for name, src in mapping.items():
        if isinstance(src, int):
            src = F.col(names[src])
        out = out.withColumn(name, _col(src))
    return out.select(*mapping.keys())


def filter_plays(log: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows of the log that are plays: page exactly 'NextSong'."""
    return log.where(F.col(page_col) == "NextSong")


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is present and not ''."""
    return df.where(F.col(column) != "")


def filter_by_key(df: DataFrame, **equals) -> DataFrame:
    """Conjunction of equalities with literal values."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in equals.items()], F.lit(True))
    return df.where(cond)


def first_record_per_file(df: DataFrame, file_col: str = "file_path",
                          position_col: str = "record_no") -> DataFrame:
    """The first record of each file."""
    return dedup_by_key(df, [file_col], [position_col])


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT over ``columns``; nulls compare equal."""
    return (df.select(*columns) if columns else df).distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence, keep: str = "first") -> DataFrame:
    """One whole row per key: the first (or last) in ``order``.

    Ties in ``order`` are broken by every other column, ascending with nulls
    last (a populated row wins over a partly empty copy), so the choice is
    deterministic. Planned as a per-key top-1 (a window group limit), so each key's
    rows are ranked after one shuffle on the key and partial limits run before it.
    """
    order_cols = [_col(c) for c in order]
    rest = [F.col(c) for c in df.columns if c not in keys]
    if keep == "first":
        spec = [c.asc_nulls_first() for c in order_cols] + [c.asc_nulls_last() for c in rest]
    elif keep == "last":
        spec = [c.desc_nulls_last() for c in order_cols] + [c.asc_nulls_last() for c in rest]
    else:
        raise ValueError(keep)
    w = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row with, per column, the number of rows where it is null; one pass."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def order_rows(df: DataFrame, by: Sequence) -> DataFrame:
    """Ascending order by the given columns."""
    return df.orderBy(*[_col(c).asc() for c in by])


def preview(df: DataFrame, n: int = 5, order: Sequence | None = None) -> DataFrame:
    """A few rows of a table; repeatable when ``order`` is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
