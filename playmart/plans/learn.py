"""Learned models over listening activity: song recommendations and downgrade prediction.

Both train with Spark ML on features built by grouped aggregates. Ids are
indexed with the distributed sequence operator rather than a label indexer, so no
catalog-sized label list passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import non_empty, user_id_int
from playmart.functions.time import MS_PER_DAY, utc_date
from playmart.operators.scan import sequence_id
from playmart.plans.events import clean_event_log, clean_matched_plays
from playmart.session import work_root

# ---------------------------------------------------------------- recommendations


def play_counts(plays: DataFrame) -> DataFrame:
    """(user_id, song_id, plays) for matched plays by known users."""
    return (plays.where(non_empty("userId")).select(user_id_int("userId").alias("user_id"), "song_id")
            .where(F.col("user_id").isNotNull()).groupBy("user_id", "song_id")
            .agg(F.count(F.lit(1)).alias("plays")))


def recommend_unplayed(counts: DataFrame, n: int = 10, rank: int = 16, max_iter: int = 10,
                       reg: float = 0.1, alpha: float = 2.0, seed: int = 7) -> DataFrame:
    """Top ``n`` unplayed songs per user from implicit-feedback ALS factors.

    All songs are scored for all users, and every user gets ``n`` unplayed songs while
    the catalog has them.
    """
    spark = counts.sparkSession
    work_root(spark)
    counts = counts.checkpoint(eager=True)
    songs = counts.select("song_id").distinct()
    song_ix = sequence_id(songs, "item", ["song_id"], start=0).checkpoint()
    data = counts.join(song_ix, "song_id").select(
        F.col("user_id").alias("user"), F.col("item").cast("int").alias("item"),
        F.col("plays").cast("float").alias("rating"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
              checkpointInterval=5)
    model = als.fit(data)
    top = best_unplayed(model.userFactors, model.itemFactors, data, n)
    return top.join(song_ix, "item").select(
        F.col("user").alias("user_id"), F.col("rank").cast("int").alias("rank"), "song_id",
        F.col("score").cast("double").alias("score"))


def best_unplayed(users: DataFrame, items: DataFrame, played: DataFrame, n: int, users_per_part: int = 1 << 14,
                  items_per_part: int = 1 << 18) -> DataFrame:
    """The ``n`` items with the highest factor products for each user, without those that the user played.

    ``users`` and ``items`` hold (id, features), ``played`` holds (user, item). Both sides are
    divided into parts, and each pair of parts meets in one task, which returns ``n`` items
    a user at most. So memory doesn't grow with either side, and neither passes through the
    driver. Of equal scores the greater item id comes first.
    """
    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    user_parts = users.count() // users_per_part + 1
    item_parts = max(items.count() // items_per_part + 1, -(-tasks // user_parts))
    own = played.groupBy("user").agg(F.collect_list("item").alias("played"))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    every = lambda parts: F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))
    left = (users.join(own, F.col("id") == F.col("user")).select("user", "features", "played", part(user_parts).alias("up"))
            .withColumn("ip", every(item_parts)))
    # One row for each part, since every part of the users gets a copy.
    right = (items.groupBy(part(item_parts).alias("ip")).agg(F.collect_list(F.struct("id", "features")).alias("items"))
             .withColumn("up", every(user_parts)))
    found = left.groupBy("up", "ip").cogroup(right.groupBy("up", "ip")).applyInArrow(
        lambda u, i: _best_of_parts(u, i, n), "user int, item int, score float")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").desc())
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _best_of_parts(users: pa.Table, items: pa.Table, n: int, rows: int = 1024, columns: int = 4096) -> pa.Table:
    """The ``n`` best unplayed items of one part for each user of another.

    Items come by falling length of their factors. A product is at most the product of both
    lengths, so a user is done when no later item can reach the ``n`` found.
    """
    out = {"user": [np.empty(0, np.int32)], "item": [np.empty(0, np.int32)], "score": [np.empty(0, np.float32)]}
    if users.num_rows and items.num_rows:
        block = pa.concat_arrays(items["items"].chunks).flatten()
        ids = block.field("id").to_numpy()
        factors = block.field("features").flatten().to_numpy().reshape(len(ids), -1)
        lengths = np.linalg.norm(factors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, factors, lengths = ids[order], factors[order], lengths[order]
        by_id = np.argsort(ids)
        for start in range(0, users.num_rows, rows):
            some = users.slice(start, rows).combine_chunks()
            names, own = some["user"].to_numpy(), pa.concat_arrays(some["played"].chunks)
            wanted = pa.concat_arrays(some["features"].chunks).flatten().to_numpy().reshape(len(names), -1)
            reach = np.linalg.norm(wanted, axis=1) * np.float32(1.0001)  # above any rounding
            # Where the users' own items stand among those of this part.
            who, what = np.repeat(np.arange(len(names)), own.value_lengths().to_numpy()), own.flatten().to_numpy()
            at = by_id[np.minimum(np.searchsorted(ids, what, sorter=by_id), len(ids) - 1)]
            who, at = who[ids[at] == what], at[ids[at] == what]
            none = _ranked(np.float32(-np.inf), 0)
            best = np.full((len(names), n), none)
            first, last = 0, min(64, len(ids))
            while first < last:
                least = _score(best.min(axis=1))
                live = np.flatnonzero(reach * lengths[first] >= least)
                if not len(live):
                    break
                scores = wanted[live] @ factors[first:last].T
                row = np.full(len(names), -1)
                row[live] = np.arange(len(live))
                mine = (at >= first) & (at < last) & (row[who] >= 0)
                scores[row[who[mine]], at[mine] - first] = -np.inf
                # Few products reach what is found already; the n greatest of each user join it.
                user, item = np.nonzero(scores >= least[live, None])
                key = _ranked(scores[user, item], ids[first + item])
                by_key = np.lexsort((key, user))
                user, key = user[by_key], key[by_key]
                place = np.searchsorted(user, user, "right") - 1 - np.arange(len(user))
                more = np.full((len(live), n), none)
                more[user[place < n], place[place < n]] = key[place < n]
                best[live] = np.partition(np.hstack([best[live], more]), -n, axis=1)[:, -n:]
                first, last = last, min(last + min(last, columns), len(ids))
            score = _score(best)
            kept = score > -np.inf
            out["user"].append(np.repeat(names, n)[kept.ravel()])
            out["item"].append((best & 0xFFFFFFFF).astype(np.int32)[kept])
            out["score"].append(score[kept])
    return pa.table({name: np.concatenate(parts) for name, parts in out.items()})


def _ranked(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Scores and ids as whole numbers that sort by score, then id."""
    bits = np.asarray(scores, np.float32).view(np.int32)
    return (np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype(np.int64) << 32) | ids


def _score(ranked: np.ndarray) -> np.ndarray:
    """The scores in numbers made by ``_ranked``."""
    bits = (ranked >> 32).astype(np.int32)
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype(np.int32).view(np.float32)


def song_recommendations(spark: SparkSession, root: str, n: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """Ten unplayed catalog songs per user, from factors learned on play counts."""
    return recommend_unplayed(play_counts(clean_matched_plays(spark, root, ["userId"], clean)), n)


# ---------------------------------------------------------------- downgrade prediction

FEATURES = ["events", "plays", "sessions", "active_days", "listen_hours", "thumbs_up", "thumbs_down",
            "add_friend", "add_playlist", "errors", "downgrade_views", "upgrade_views", "adverts",
            "paid_share", "tenure_days", "is_paid"]


def churn_features(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Per user: activity features before the cutoff and the label (a downgrade after it).

    The cutoff is ``horizon_days`` before the last event day; it is read as one
    scalar. Features use only events before the cutoff.
    """
    ev = events.where(non_empty("userId")).withColumn("d", utc_date("ts"))
    last_ms = ev.agg(F.max("ts")).first()[0]
    cutoff = (last_ms // MS_PER_DAY - horizon_days) * MS_PER_DAY
    before = ev.where(F.col("ts") < cutoff)
    page = F.col("page")
    pages = {"plays": "NextSong", "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "add_friend": "Add Friend",
             "add_playlist": "Add to Playlist", "errors": "Error", "downgrade_views": "Downgrade",
             "upgrade_views": "Upgrade", "adverts": "Roll Advert"}
    latest = F.struct(-F.col("ts"), -F.col("sessionId"), -F.col("itemInSession"), F.col("level"))
    # First one row for each day of a session: counting distinct values copies every row that it reads.
    days = before.groupBy("userId", "sessionId", "d").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(page == p).alias(name) for name, p in pages.items()],
        F.sum(F.when(page == "NextSong", F.col("length"))).alias("seconds"),
        F.count_if(F.col("level") == "paid").alias("paid"), F.count("level").alias("levels"),
        F.min("registration").alias("registration"), F.min(latest).alias("latest"))
    feats = days.groupBy("userId").agg(
        *[F.sum(c).cast("double").alias(c) for c in ["events", *pages]],
        F.count_distinct("sessionId").cast("double").alias("sessions"),
        F.count_distinct("d").cast("double").alias("active_days"),
        (F.coalesce(F.sum("seconds"), F.lit(0.0)) / 3600).alias("listen_hours"),
        F.try_divide(F.sum("paid").cast("double"), F.sum("levels")).alias("paid_share"),
        ((F.lit(cutoff) - F.min("registration")) / F.lit(MS_PER_DAY)).alias("tenure_days"),
        (F.min("latest")["level"] == "paid").cast("double").alias("is_paid"))
    labels = (ev.where((F.col("ts") >= cutoff) & (page == "Submit Downgrade"))
              .select("userId").distinct().withColumn("label", F.lit(1.0)))
    return (feats.join(labels, "userId", "left")
            .select(user_id_int("userId").alias("user_id"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                                            for c in FEATURES],
                    F.coalesce("label", F.lit(0.0)).alias("label"))
            .where(F.col("user_id").isNotNull()))


def train_churn(data: DataFrame, test_share: float = 0.25, seed: int = 11) -> tuple[DataFrame, float]:
    """Fit a scaled logistic regression on a hashed train split; return (predictions, held-out AUC)."""
    split = F.when(F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(100)) < int(test_share * 100),
                   F.lit("test")).otherwise(F.lit("train"))
    work_root(data.sparkSession)
    data = data.withColumn("split", split).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           weightCol="weight"),
    ])
    train = data.where(F.col("split") == "train")
    pos = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1.0, F.lit(0.5 / max(pos, 1e-9))).otherwise(F.lit(0.5 / max(1 - pos, 1e-9)))
    model = pipe.fit(train.withColumn("weight", weight))
    scored = model.transform(data.withColumn("weight", F.lit(1.0)))
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(test) if test.select("label").distinct().count() > 1 \
        else float("nan")
    out = scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"),
                        (F.col("prediction") == 1.0).alias("predicted_downgrade"),
                        (F.col("label") == 1.0).alias("downgraded"), "split")
    return out, auc


def churn_prediction(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per user: probability of submitting a downgrade in the final two weeks, from earlier activity."""
    cols = ["userId", "page", "level", "length", "registration"]
    out, _ = train_churn(churn_features(clean_event_log(spark, root, cols, clean)))
    return out
