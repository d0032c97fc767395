"""Graph queries against plain-Python versions of the same definitions."""

from collections import defaultdict

import numpy as np

from playmart.plans import graph
from playmart.plans.events import clean_plays, matched_plays
from playmart.sources import tables
from tests.compare import assert_same


def test_co_listened_artists_matches_reference(spark, root, con):
    assert_same(graph.co_listened_artists(spark, root), con, graph.CO_LISTENED_ARTISTS_SQL)


def test_pairs_with_and_without_pruning(spark):
    # Made-up listeners: user u hears every artist whose number divides u, and all hear artist 1.
    listens = spark.createDataFrame([(str(u), f"AR{a:02d}") for u in range(1, 400) for a in range(1, 31) if u % a == 0],
                                    "user string, artist_id string")
    whole = graph.co_listened_pairs(listens, 12, at_once=50).collect()
    pruned = graph.prune_for_top_pairs(listens, 12)
    assert pruned.count() < listens.count()
    assert graph.co_listened_pairs(pruned, 12).collect() == whole
    assert [tuple(r) for r in whole[:4]] == [(1, "AR01", "AR02", 199), (2, "AR01", "AR03", 133),
                                             (3, "AR01", "AR04", 99), (4, "AR02", "AR04", 99)]
    assert graph.co_listened_pairs(listens.limit(0)).count() == 0


def test_duplicate_clusters_match_union_find(spark, root):
    rows = tables.song_records(spark, root).select("song_id", "title", "artist_name", "duration").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for r in rows:
        if r.title is None or r.artist_name is None or r.duration is None:
            continue
        by_key[(r.title, r.artist_name, r.duration)].add(r.song_id)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for ids in by_key.values():
        if len(ids) > 1:
            for i in ids:
                members[find(i)].append(i)
    want = {}
    for ids in members.values():
        ids = sorted(set(ids))
        for i in ids:
            want[i] = (ids[0], len(ids))
    got = {r.song_id: (r.cluster_id, r.cluster_size)
           for r in graph.song_duplicate_clusters(spark, root).collect()}
    assert got == want


def test_artist_rank_matches_dense_power_iteration(spark, root):
    plays = matched_plays(clean_plays(spark, root), tables.song_records(spark, root))
    edges = graph.transition_edges(plays).collect()
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    ix = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[ix[e.src], ix[e.dst]] += e.w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0) @ m
        r = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
    got = {x.artist_id: x.rank for x in graph.artist_transition_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - r[ix[a]]) for a in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_duplicate_clusters_match_reference(spark, root, con):
    assert_same(graph.song_duplicate_clusters(spark, root), con, graph.SONG_DUPLICATE_CLUSTERS_SQL)
