"""URL filtering with a cascade of Bloom filters: exact answers without a join.

The first filter holds the listed keys, the second the unlisted keys of the corpus
that the first lets through by mistake, the third the listed keys that the second
lets through, and so on until no mistake is left. Since every key of the corpus took
part in the building, the cascade answers exactly for all of them, at a few bits a
listed key, and is small enough to be sent to every executor.

Rules: a null key is not listed; a key given both ways counts as listed; repeated keys
count once; without listed keys nothing is listed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _places(first: np.ndarray, second: np.ndarray, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key in a filter: a row for each key."""
    a, b = first.astype(np.uint64)[:, None], second.astype(np.uint64)[:, None] | np.uint64(1)
    return (a + np.arange(hashes, dtype=np.uint64) * b) % np.uint64(bits)


def _hashes(key: Column, level: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)]


@dataclass(frozen=True)
class Level:
    """One Bloom filter; filters with different numbers hash keys differently."""

    number: int
    bits: int
    hashes: int
    words: np.ndarray

    def hash_columns(self, key: Column) -> list[Column]:
        return _hashes(key, self.number)


def fill_filter(keys: DataFrame, count: int, level: int = 0, rate: float = 0.02, most_bytes: int = 64 << 20) -> Level:
    """A Bloom filter over the column ``key``, put together by Spark.

    About ``rate`` of other keys pass too; more if that would take over ``most_bytes``.
    """
    bits = max(64, min(8 * most_bytes, math.ceil(-count * math.log(rate) / math.log(2) ** 2)))
    hashes = min(24, max(1, round(bits / max(1, count) * math.log(2))))

    @F.pandas_udf("array<bigint>")
    def places(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(_places(first.to_numpy(), second.to_numpy(), bits, hashes).astype(np.int64)))

    place = keys.select(F.explode(places(*_hashes(F.col("key"), level))).alias("place"))
    words = place.groupBy(F.expr("place div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("value"))
    full = np.zeros(-(-bits // 64), np.int64)
    for word, value in words.toLocalIterator():
        full[word] = value
    return Level(level, bits, hashes, full.view(np.uint64))


@dataclass(frozen=True)
class Cascade:
    """Filters by turns over listed and unlisted keys."""

    levels: tuple[Level, ...]

    def contains(self, spark: SparkSession, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key that the cascade was built over."""
        if not self.levels:
            return F.lit(False)
        shared = spark.sparkContext.broadcast(self.levels)

        @F.pandas_udf("boolean")
        def listed(hashes: pd.Series) -> pd.Series:
            if hashes.empty:
                return pd.Series([], dtype=bool)
            table = np.array(hashes.tolist(), np.int64)
            answer, going = np.zeros(len(table), bool), np.arange(len(table))
            for i, level in enumerate(shared.value):
                inside = _inside(level, table[going, 2 * i], table[going, 2 * i + 1])
                answer[going[~inside]] = i % 2 == 1
                going = going[inside]
            answer[going] = len(shared.value) % 2 == 1
            return pd.Series(answer)

        both = [h for i in range(len(self.levels)) for h in _hashes(key, i)]
        return F.coalesce(key.isNotNull() & listed(F.array(*both)), F.lit(False))


def _inside(level: Level, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    places = _places(first, second, level.bits, level.hashes)
    return ((level.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)


def passes(spark: SparkSession, level: Level):
    """A function of a key's two hashes: whether the filter lets the key through."""
    shared = spark.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def inside(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_inside(shared.value, first.to_numpy(), second.to_numpy()), dtype=bool)

    return inside


def build_cascade(keys: DataFrame, key_col: str = "key", listed_col: str = "listed",
                  rate: float = 0.02, max_bytes: int = 64 << 20) -> Cascade:
    """Build the cascade over the whole key universe, a row for each key and whether it is listed.

    Each filter is collected, so its size is checked against ``max_bytes`` first. The
    keys are written once to the session's checkpoint folder and read from there.
    """
    distinct = (keys.where(F.col(key_col).isNotNull()).groupBy(F.col(key_col).alias("key"))
                .agg(F.max(F.coalesce(F.col(listed_col), F.lit(False))).alias("listed")).checkpoint())
    counts = dict(distinct.groupBy("listed").count().collect())
    inside, outside = distinct.where("listed").select("key"), distinct.where("not listed").select("key")
    count, levels = counts.get(True, 0), []
    while count:
        if count * 1.25 * math.log2(1 / rate) > 8 * max_bytes:
            raise ValueError(f"a filter for {count} keys takes more than {max_bytes} bytes")
        level = fill_filter(inside, count, len(levels), rate, max_bytes)
        levels.append(level)
        mistaken = outside.where(passes(keys.sparkSession, level)(*level.hash_columns(F.col("key"))))
        inside, outside, count = mistaken, inside, mistaken.count()
    return Cascade(tuple(levels))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def match_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def hosts_under(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """The hosts that are one of ``domains`` or lie below one: (host). Each table's first column counts; A-Z is lower-cased."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    names = domains.select(F.translate(domains[domains.columns[0]], UPPER, LOWER).alias("domain")).where("domain != ''").distinct()
    each = hosts.select(hosts[hosts.columns[0]].alias("host")).distinct().select("host", F.explode(above).alias("domain"))
    return each.join(names, "domain").select("host").distinct()


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_names: list[str], id_col: str = "page_id",
               url_col: str = "url", blocked_domains: DataFrame | None = None) -> DataFrame:
    """Allow or block every url: (id, host, path, rule, verdict, listed).

    The longest fitting rule decides. Elsewhere a url is blocked if its host is listed,
    which holds when one of the host's labels is in ``blocked_names`` or when it is, or
    lies below, a domain in the first column of the table ``blocked_domains``, which can be
    of any length: only the hosts of the pages are matched with it, once, before the
    cascade is built over them. A null or malformed url has an empty host.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    names = F.array(*map(F.lit, blocked_names)) if blocked_names else F.array().cast("array<string>")
    keys = parts.select(F.col("host").alias("key"), F.arrays_overlap(F.split("host", r"\."), names).alias("listed"))
    if blocked_domains is not None:
        keys = keys.unionByName(hosts_under(parts.select("host"), blocked_domains).select(
            F.col("host").alias("key"), F.lit(True).alias("listed")))
    cascade = build_cascade(keys)
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), verdict.alias("by_rule"),
                          cascade.contains(pages.sparkSession, F.col("host")).alias("listed"))
    method = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "rule",
                         F.coalesce("by_rule", method).alias("verdict"), "listed")
