"""Graph analytics over the catalog and the play sequence.

- ``co_listened_artists``: artist pairs shared by the most listeners, from the pairs
  that occur among each user's artists.
- ``song_duplicate_clusters``: connected components of songs linked by shared
  (title, artist name, duration), by minimum-label propagation.
- ``artist_transition_rank``: PageRank over artist-to-artist transitions.

Iterative jobs persist each step and cut lineage with ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import non_empty
from playmart.functions.time import floor_div
from playmart.operators.scan import ordered_scan, sequence_id
from playmart.plans.events import clean_matched_plays, clean_plays, matched_plays
from playmart.plans.sql_common import EXACT_KEYS_CTE, clean_cte
from playmart.operators.components import connected_components
from playmart.session import work_root
from playmart.sources import tables

# ---------------------------------------------------------------- co-listened artist pairs

# Pairs that a task holds before it counts them and hands the counts on.
PAIRS_AT_ONCE = 4_000_000


def _count_pairs(width: int, at_once: int):
    """How many users share each pair of artists (numbers below ``width``), per stretch of users.

    Rows hold a user's artists and the stretch of first artists whose pairs are asked for.
    """
    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        pairs, users = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"pair": pairs, "users": users})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for artists, start, end in zip(batch["artists"], batch["start"], batch["end"]):
                for i in range(start, min(end, len(artists) - 1)):
                    held.append(artists[i] * width + artists[i + 1:])
                    size += len(held[-1])
                    if size >= at_once:
                        yield counted(held)
                        held, size = [], 0
        if held:
            yield counted(held)
    return run


def co_listened_pairs(listens: DataFrame, top: int = 1000, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Top artist pairs by shared listeners from distinct (user, artist_id) rows, which are read twice.

    Each user's artists are brought together, which are as many as there are artists
    at most. A user with very many of them is dealt out by stretches of first artists, so
    no task makes all of one user's pairs. Tasks count the pairs of many users before
    anything is shuffled, so only pairs that occur leave a task, each once per stretch.
    """
    idx = sequence_id(listens.select("artist_id").distinct(), "idx", ["artist_id"], start=0)
    width = max(1, idx.count())
    by_user = listens.join(idx, "artist_id").groupBy("user").agg(F.sort_array(F.collect_list("idx")).alias("artists"))
    step = F.greatest(F.lit(1), F.lit(at_once) / F.size("artists")).cast("int")
    stretches = by_user.select("artists", step.alias("step"), F.explode(F.sequence(F.lit(0), F.size("artists"), step)).alias("start"))
    stretches = stretches.select("artists", "start", (F.col("start") + F.col("step")).alias("end")).repartition(
        F.xxhash64("artists", "start"))
    counts = stretches.mapInPandas(_count_pairs(width, at_once), "pair long, users long")
    # Artists are numbered in the order of their ids, so pairs are in order, too.
    ranked = (counts.groupBy("pair").agg(F.sum("users").alias("users"))
              .orderBy(F.col("users").desc(), "pair").limit(top)
              .select(floor_div("pair", width).alias("a"), F.pmod("pair", F.lit(width)).alias("b"), "users"))
    out = (ranked.join(idx.select(F.col("idx").alias("a"), F.col("artist_id").alias("artist_a")), "a")
           .join(idx.select(F.col("idx").alias("b"), F.col("artist_id").alias("artist_b")), "b"))
    w = Window.orderBy(F.col("users").desc(), "artist_a", "artist_b")
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "artist_a", "artist_b", "users")


def prune_for_top_pairs(listens: DataFrame, top: int) -> DataFrame:
    """Keep only artists that can be in a top pair; exact.

    A pair's count is at most the smaller of its two artists' listener counts.
    Exact counts among the K most-listened artists (K(K-1)/2 >= top) give T, the
    top-th best count there, which can only be at or below the true top-th best;
    so every top pair has a count of at least T, and both of its artists have at
    least T listeners. Artists below T are dropped before pairs are counted.
    """
    k = math.ceil((1 + math.sqrt(1 + 8 * top)) / 2)
    degree = listens.groupBy("artist_id").agg(F.count(F.lit(1)).alias("deg"))
    head = degree.orderBy(F.col("deg").desc(), "artist_id").limit(k).select("artist_id")
    sample = co_listened_pairs(listens.join(F.broadcast(head), "artist_id"), top)
    floor = sample.agg(F.count(F.lit(1)).alias("n"), F.min("users").alias("t")).first()
    if floor["n"] < top:
        return listens
    keep = degree.where(F.col("deg") >= floor["t"]).select("artist_id")
    return listens.join(keep, "artist_id")


def co_listened_artists(spark: SparkSession, root: str, top: int = 1000, clean: DataFrame | None = None) -> DataFrame:
    """The artist pairs shared by the most listeners ('fans also like')."""
    plays = clean_matched_plays(spark, root, ["userId"], clean).where(non_empty("userId"))
    listens = _checkpointed(plays.select(F.col("userId").alias("user"), "artist_id").distinct())
    return co_listened_pairs(prune_for_top_pairs(listens, top), top)


# ---------------------------------------------------------------- duplicate song clusters

def _checkpointed(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def song_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Song ids that are one recording under several ids, linked through shared title, artist and duration."""
    r = tables.song_records(spark, root).select("song_id", "title", "artist_name", "duration")
    # Every id of a recording is linked to the least one, so a large group stays a star.
    recordings = r.groupBy("title", "artist_name", "duration").agg(F.min("song_id").alias("first"))
    same = [r[c].eqNullSafe(recordings[c]) for c in ("title", "artist_name", "duration")]
    pairs = r.join(recordings, same).select("song_id", "first").where("song_id > first")
    labels = connected_components(pairs, "song_id", "first")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("song_id"), F.col("label").alias("cluster_id"), "cluster_size"))


# ---------------------------------------------------------------- artist transition rank

def transition_edges(plays: DataFrame) -> DataFrame:
    """Weighted edges between the artists of adjacent plays in a session (both matched)."""
    seq = plays.select("sessionId", "itemInSession", "artist_id")
    s = ordered_scan(seq, ["sessionId"], ["itemInSession"], floor_div("itemInSession", 4096), lag=["artist_id"])
    return (s.where(F.col("prev_artist_id").isNotNull() & F.col("artist_id").isNotNull())
            .groupBy(F.col("prev_artist_id").alias("src"), F.col("artist_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300,
             steps: int = 8) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1. Returns (node, rank).

    What dangling nodes give to all alike only scales the solution, so the steps leave it
    out and the ranks are brought to the sum 1 at the end. Several steps run as one job.
    Where walks cannot leave a group of nodes, each step shrinks the error by exactly the
    damping, so the last two steps tell where they lead, and the next job starts there.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("wsum"))
    trans = _checkpointed(edges.join(out_w, "src").select("src", "dst", (damping * F.col("w") / F.col("wsum")).alias("p")))
    nodes = trans.select(F.col("src").alias("node")).union(trans.select("dst")).distinct()
    own = rank = _checkpointed(nodes.withColumn("rank", F.lit(1 - damping)))
    for _ in range(0, max_iter, steps):
        before = rank
        for _ in range(steps):
            last = rank
            given = trans.join(rank, F.col("node") == F.col("src")).select("dst", F.col("rank") * F.col("p"))
            rank = own.union(given).groupBy("node").agg(F.sum("rank").alias("rank"))
        ahead = rank.select("node", F.col("rank") / (1 - damping)).union(
            last.select("node", F.col("rank") * (-damping / (1 - damping))))
        rank = _checkpointed(ahead.toDF("node", "rank").groupBy("node").agg(F.sum("rank").alias("rank")))
        change, total = rank.join(before.withColumnRenamed("rank", "old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank")).first()
        if not total or change < tol * total:
            return rank.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks still change by {change / total:.3g} after {max_iter} steps; allow more steps or a larger tol")


def artist_transition_rank(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """PageRank of artists over transitions between consecutive plays within sessions."""
    plays = matched_plays(clean_plays(spark, root, ["song", "artist", "length"], clean),
                          tables.song_records(spark, root))
    ranks = pagerank(transition_edges(plays))
    return ranks.select(F.col("node").alias("artist_id"), "rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CO_LISTENED_ARTISTS_SQL = f"""
WITH {clean_cte(["userId", "page", "song", "artist", "length"])}, {EXACT_KEYS_CTE},
l AS (SELECT DISTINCT c.userId, k.artist_id FROM clean c
      JOIN exact_keys k ON c.song = k.title AND c.artist = k.name AND c.length = k.duration
      WHERE c.page = 'NextSong' AND c.userId <> ''),
p AS (SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS users
      FROM l a JOIN l b ON a.userId = b.userId AND a.artist_id < b.artist_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY users DESC, artist_a, artist_b) AS INTEGER) AS rank, *
FROM p ORDER BY users DESC, artist_a, artist_b LIMIT 1000"""

SONG_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE k AS (SELECT DISTINCT song_id, title, artist_name, duration FROM song_records),
e AS (SELECT DISTINCT a.song_id AS s, b.song_id AS t FROM k a JOIN k b
      ON a.title = b.title AND a.artist_name = b.artist_name AND a.duration = b.duration
      WHERE a.song_id <> b.song_id),
r(s, t) AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM r JOIN e ON r.t = e.s),
comp AS (SELECT s AS song_id, least(s, min(t)) AS cluster_id FROM r GROUP BY s)
SELECT song_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""
