"""Conformance, quarantine, key audits and scalar data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_quarantine(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, quarantined) by a reason column expression that is null for good rows."""
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def key_violations(df: DataFrame, keys: Sequence[str], table_name: str, key_text=None) -> DataFrame:
    """Key values that are null or occur more than once, with their number of rows."""
    keys = list(keys)
    text = key_text if key_text is not None else F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return (counted.where(any_null | (F.col("occurrences") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.when(any_null, F.lit(None).cast("string")).otherwise(text).alias("key_value"),
                    "occurrences"))


@dataclass(frozen=True)
class Check:
    """A named scalar query with the value it must return."""
    name: str
    sql: str
    expected: int | None


def quality_report(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One row per check: check_name, actual, expected, passed (two nulls are equal).

    Each check's query runs as its own aggregate; nothing leaves the cluster but
    the one value per check.
    """
    parts = []
    for c in checks:
        q = spark.sql(c.sql)
        parts.append(q.select(
            F.lit(c.name).alias("check_name"),
            F.col(q.columns[0]).cast("bigint").alias("actual"),
            F.lit(c.expected).cast("bigint").alias("expected")))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("actual").eqNullSafe(F.col("expected")))


class QualityCheckError(RuntimeError):
    """Raised for failed checks; ``report`` holds the rows of all checks."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


def enforce(report: DataFrame) -> None:
    """Fail when any check in a materialized report did not pass."""
    rows = report.collect()  # one for each check
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckError(f"data quality checks failed: {', '.join(sorted(failed))}", rows)


def conform(df: DataFrame, columns, required=(), limits: dict | None = None,
            on_error: str = "fail") -> DataFrame | tuple[DataFrame, DataFrame]:
    """Cast to declared (name, type) columns and enforce NOT NULL and byte-length rules.

    With ``on_error="fail"`` the first violating row stops the job with an error
    naming the rule; with ``"quarantine"`` returns (good, quarantined) instead.
    A value that does not cast is a violation too, never a silent null.
    """
    limits = limits or {}
    casted = df.select(*[F.col(n).try_cast(t).alias(n) for n, t in columns],
                       *[F.col(n).alias(f"_src_{n}") for n, _ in columns])
    reason = F.lit(None).cast("string")
    for n, _ in reversed(list(columns)):
        bad_cast = F.col(f"_src_{n}").isNotNull() & F.col(n).isNull()
        reason = F.when(bad_cast, F.lit(f"{n}: does not cast")).otherwise(reason)
    for n in reversed(list(required)):
        reason = F.when(F.col(n).isNull(), F.lit(f"{n}: null in a required column")).otherwise(reason)
    for n, limit in limits.items():
        reason = F.when(F.octet_length(F.col(n)) > limit, F.lit(f"{n}: over {limit} bytes")).otherwise(reason)
    names = [n for n, _ in columns]
    if on_error == "fail":
        checked = casted.withColumn("_reason", reason)
        return checked.select(*[F.when(F.col("_reason").isNull(), F.col(n))
                                .otherwise(F.raise_error(F.concat(F.lit("load rejected: "), F.col("_reason"))))
                                .alias(n) if i == 0 else F.col(n) for i, n in enumerate(names)])
    good, bad = split_quarantine(casted, reason)
    return good.select(*names), bad.select(*[F.col(f"_src_{n}").alias(n) for n in names], "reason")
