"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import work_root


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an undirected graph with the least node of its component: (node, label).

    Alternates two steps that hang nodes to the least of their neighbours until the
    edges form stars; the number of rounds grows with the logarithm of the longest
    chain, and the loop ends only when nothing changes. Hubs are combined before each
    shuffle. Pairs with a null end are ignored; a node paired with itself alone is kept.
    """
    work_root(pairs.sparkSession)
    given = pairs.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    edges = given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    alone = edges.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("label"))
    edges = edges.where("u > v")
    state = lambda rows: rows.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    before = state(edges)
    while True:
        # Each node's greater neighbours move to its least neighbour (or to itself).
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Each node and its lesser neighbours move to the least of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
    centres = stars.select(F.col("label").alias("node"), "label").distinct()
    linked = stars.unionByName(centres)
    return linked.unionByName(alone.join(linked, "node", "left_anti"))
