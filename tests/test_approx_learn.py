"""Approximate aggregates within their error bounds; learned outputs checked on held-out data."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.plans import approx, learn
from playmart.plans.events import clean_event_log, clean_matched_plays


def test_distinct_listeners_within_five_percent(spark, root, con):
    exact = dict(con.sql(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT nullif(userId, '')) "
        "FROM activity_log GROUP BY 1").fetchall())
    got = {r.date: r.listeners_estimate for r in approx.approx_distinct_listeners_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_length_quantiles_within_two_percent(spark, root, con):
    rows = con.sql("SELECT level, list_sort(list(length)) FROM activity_log "
                   "WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY level").fetchall()
    got = {r.level: r for r in approx.approx_length_quantiles(spark, root).collect()}
    for level, xs in rows:
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            exact = xs[max(0, math.ceil(q * len(xs)) - 1)]
            assert abs(getattr(got[level], name) - exact) <= 0.02 * abs(exact)


def test_heavy_hitters_bounds(spark, root, con):
    n = con.sql("SELECT count(*) FROM activity_log WHERE page = 'NextSong'").fetchall()[0][0]
    exact = {(s, a): c for s, a, c in con.sql(
        "SELECT song, artist, count(*) FROM activity_log WHERE page = 'NextSong' GROUP BY ALL").fetchall()}
    got = {(r.song, r.artist): r.plays_estimate for r in approx.approx_heavy_hitter_songs(spark, root).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.0005 * n
        assert abs(est - exact[k]) <= 0.0001 * n


@pytest.mark.parametrize("data", ["sf0.01"])
def test_recommendations_are_unplayed_and_beat_chance(spark, data):
    from tests.compare import data_root
    root = data_root(data)
    counts = learn.play_counts(clean_matched_plays(spark, root))
    # Hold out one played song per user (the one with the largest id) and train on the rest.
    w = F.row_number().over(Window
                            .partitionBy("user_id").orderBy(F.col("song_id").desc()))
    ranked = counts.withColumn("_r", w)
    held = ranked.where("_r = 1").select("user_id", "song_id")
    train = ranked.where("_r > 1").drop("_r")
    recs = learn.recommend_unplayed(train, 10).persist()
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"))
    assert per_user.where("n <> 10 OR m <> 10").count() == 0
    assert recs.join(train, ["user_id", "song_id"]).count() == 0
    hits = recs.join(held, ["user_id", "song_id"]).count()
    users = held.count()
    songs = counts.select("song_id").distinct().count()
    assert hits / users > 10 / songs


def test_best_unplayed_equals_all_products(spark):
    """Factors are random numbers; equal ones tie. Work is divided into several parts of both sides."""
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(70, 4)).astype("f"), (rng.normal(size=(9000, 4)) * rng.random((9000, 1)) ** 4).astype("f")
    played = [(u, int(i)) for u in range(70) for i in np.argsort(-(items @ users[u]))[:u:2]] + [(0, 8999)]
    table = lambda rows: spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(rows)],
                                               "id int, features array<float>")
    got = learn.best_unplayed(table(users), table(items), spark.createDataFrame([*played, *[(u, 0) for u in range(70)]],
                                                                                "user int, item int"), 5, 30, 4000)
    found = {(r.user, r.rank): (r.item, r.score) for r in got.collect()}
    assert len(found) == 70 * 5
    for u in range(70):
        scores = items @ users[u]
        scores[[0, *[i for v, i in played if v == u]]] = -np.inf
        for rank, i in enumerate(np.argsort(-scores)[:5], 1):
            assert found[u, rank][0] == i and abs(found[u, rank][1] - scores[i]) < 1e-5


def test_scoring_keeps_few_candidates(spark):
    """A user with a long history gets as few candidates as any other: n for each part of the items."""
    features = pa.array([[1.0, 0.5]] * 3000, pa.list_(pa.float32()))
    items = pa.table({"items": pa.array([[{"id": i, "features": f} for i, f in enumerate(features.to_pylist())]],
                                        pa.list_(pa.struct([("id", pa.int32()), ("features", pa.list_(pa.float32()))])))})
    users = pa.table({"user": pa.array([7], pa.int32()), "features": features[:1],
                      "played": pa.array([list(range(2000, 3000))], pa.list_(pa.int32()))})
    assert sorted(learn._best_of_parts(users, items, 3)["item"].to_pylist()) == [1997, 1998, 1999]


def test_churn_counts_distinct_values_of_grouped_events(spark):
    """Counting distinct values copies its input, which must not be the single events."""
    from tests.compare import data_root
    feats = learn.churn_features(clean_event_log(spark, data_root("sf0.01")), horizon_days=10)
    plan = feats._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Expand .*\n(?:\W*Project .*\n)*\W*Aggregate ", plan)


def test_churn_labels_and_probabilities(spark, root):
    feats = learn.churn_features(clean_event_log(spark, root)).persist()
    out, auc = learn.train_churn(feats)
    rows = out.collect()
    assert len(rows) == feats.count() == len({r.user_id for r in rows})
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert math.isnan(auc) or 0.0 <= auc <= 1.0


def test_churn_beats_chance_on_users_held_out(spark):
    from tests.compare import data_root
    cols = ["userId", "page", "level", "length", "registration"]
    _, auc = learn.train_churn(learn.churn_features(clean_event_log(spark, data_root("sf0.1"), cols)))
    assert auc > 0.6
