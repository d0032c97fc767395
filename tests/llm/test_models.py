"""Quality scores, whitening and conversation repair; all texts, turns and vectors here are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import conversation_repair, quality, queries, whitening
from tests.compare import data_root


# ---------------------------------------------------------------- quality

def _auc(score, label):
    ranks = np.argsort(np.argsort(score)) + 1.0
    good = label == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / good.sum() / (~good).sum()


def test_quality_of_held_out_documents(spark):
    root = data_root("sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = queries.score_quality(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert _auc(rows.score.to_numpy(), rows.quality.to_numpy()) > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.97


def test_quality_gradient_matches_differences():
    rng = np.random.default_rng(3)
    shapes = {"encode": (quality.WIDTH, 4), "shift": (4,), "value": (4, 4), "gate": (4, 4), "attend": (4,), "judge": (4,),
              "level": (1,)}
    p = {k: rng.normal(0, 0.5, s) for k, s in shapes.items()}
    x, starts, y = rng.normal(size=(9, quality.WIDTH)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])

    def loss():
        s = quality._forward(p, x, starts)["score"]
        return -(y * np.log(s) + (1 - y) * np.log(1 - s)).mean()

    gradient = quality._gradient(p, x, starts, y)
    for name, values in p.items():
        at = tuple(rng.integers(n) for n in values.shape)
        kept = values[at]
        values[at] = kept + 1e-5
        high = loss()
        values[at] = kept - 1e-5
        assert gradient[name][at] == pytest.approx((high - loss()) / 2e-5, abs=1e-6)
        values[at] = kept


def test_attention_finds_the_junk_and_odd_texts_get_scores(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["river", "stone", "walks", "green", "under", "light"]) for _ in range(n))
    junk = lambda n: " ".join(rng.choice(["$$$", "%%%x", "###"]) for _ in range(n))
    rows = [(i, words(400) if i % 2 else words(150) + junk(200) + words(150), i % 2, "clash") for i in range(80)]
    rows += [(100, None, None, "clash"), (101, "", 1, None), (None, "no id", 0, None), (102, words(60_000), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, label string")
    model = quality.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
    weights = model.attention(quality.encode_passages(words(300) + junk(400) + words(300)))
    assert 1 <= weights.argmax() < len(weights) - 1
    scores = {r.doc_id: r.score for r in docs.withColumn("score", quality.quality(model, F.col("text"))).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] > 0.7 > scores[2] and scores[102] > 0.7 and scores[100] == scores[101]
    assert len(quality.encode_passages(words(60_000))) == quality.MAX_PASSAGES
    empty = quality.fit(docs.limit(0), docs.limit(0))
    assert docs.limit(0).select(quality.quality(empty, F.col("text"))).count() == 0 and empty.share == 0


# ---------------------------------------------------------------- whitening

def test_counts_and_components_match_a_full_decomposition():
    rng = np.random.default_rng(1)
    for values in (rng.uniform(0, 9, 12), np.array([5, 5, 5, 2, 1, 1, 0, 0.0]), np.array([3 + 1e-9, 3, 1.0]), np.zeros(3)):
        q, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
        matrix = (q * values) @ q.T
        matrix = (matrix + matrix.T) / 2
        for shift in (-1.0, 0.5, 2.5, 4.9, 10.0):
            assert whitening.above(matrix, shift) == (values > shift).sum()
        found, vectors = whitening.leading_components(matrix, 4)
        expected = np.sort(values[values > 1e-9])[::-1][:4]
        assert np.allclose(found, expected, rtol=1e-12, atol=0) and np.allclose(vectors @ vectors.T, np.eye(len(found)))
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(1, values.max()))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + vectors[:50] + odd)] + [(None, vectors[0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    out = whitening.whiten(frame).toPandas()
    x = np.floor(256 * np.array(vectors))
    assert len(out) == 4 * 351 and set(out.n) == {300}
    covariance = np.cov(x.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    for k in range(1, 5):
        part = out[(out.component == k) & (out.vec_id < 300)].sort_values("vec_id")
        expected = (x - x.mean(0)) @ basis[:, -k] / np.sqrt(values[-k])
        got = part.whitened.to_numpy()
        assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)
        assert part.deviation.tolist() == [int(((300 * v - x.sum(0)) ** 2).sum()) for v in x]
    assert out.identity_error.max() < 1e-9
    for same in (frame.limit(0), frame.where("vec_id = 1"), frame.where("embedding is null")):
        assert whitening.whiten(same).count() == 0


# ---------------------------------------------------------------- conversations

def _cheapest(turns):
    """Every way to repair a few turns, tried out: (cost, edits, lines)."""
    best, seen = None, set()
    broken, gone = [], []
    for role, text in turns:
        gone.append(not text.strip() or (role, text) in seen)
        broken.append(not gone[-1] and text.rstrip()[-1] not in ".!?")
        seen.add((role, text))
    for gaps in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(gaps) > 2:
            continue
        for edits in itertools.product("DKR", repeat=len(turns)):
            if any(g and e != "D" for g, e in zip(gone, edits)):
                continue
            cost = 5 * sum(gaps) + sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (b and e != "D") for e, b in zip(edits, broken))
            audit = "".join("I" * g + e for g, e in zip(gaps, [*edits, ""]))
            if best and (cost, audit) >= best[:2]:
                continue
            kept = [(t if e == "K" else None, t[1] if e in "KR" else "") for e, t in zip(
                [e for e in audit], _aligned(audit, turns)) if e != "D"]
            for roles in itertools.product(("user", "assistant"), repeat=sum(k is None for k, _ in kept)):
                free = iter(roles)
                lines = [(k[0] if k else next(free), text) for k, text in kept]
                if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in lines)):
                    best = cost, audit, lines
    return best


def _aligned(audit, turns):
    rest = iter(turns)
    return [("", "") if e == "I" else next(rest) for e in audit]


def test_repairs_are_the_cheapest(spark, monkeypatch):
    rng = random.Random(8)
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Hi.", "Yes!", "and so", " ", "Why?", "No."]))
                 for _ in range(rng.randrange(1, 5))] for i in range(150)}
    rows = [(i, n, role, text, "clash") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    report = conversation_repair.repair(frame)
    found = {r.conv_id: r for r in report.collect()}
    turns = {}
    for r in conversation_repair.repaired_turns(frame, report).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, talk in talks.items():
        cost, audit, lines = _cheapest(talk)
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert turns.get(i, []) == lines
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest()


def test_conversation_over_many_batches_and_blocks(monkeypatch):
    monkeypatch.setattr(conversation_repair.Trail, "BLOCK", 7)
    talk = conversation_repair.Conversation(conversation_repair.Steps())
    for n in range(100):
        talk.add(2 * n, ("user", "assistant")[n % 2], f"{n}.", None)
    lines = "\n".join(f"{('user', 'assistant')[n % 2]}:{n}." for n in range(100))
    assert talk.finish() == (99, 0, 0, 0, 0, 0, "K" * 100, hashlib.sha256(lines.encode()).hexdigest())


def test_odd_conversations(spark):
    rows = [(1, None, None, None, False), (1, 5, "user", "Hi.", False), (1, 5, "user", "Hi.", False), (1, 9, "assistant", "Yes.", None),
            (2, 1, "user", "lost", True), (None, 1, "user", "Hi.", False), (None, 2, "assistant", "x " * 200_000 + ".", False),
            (3, None, "", "Hi.", False)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, lost boolean")
    found = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.repair(frame, missing="lost").collect()}
    assert found == {1: (3, 1, 1, 0, 2, 4, "DKDK"), 2: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK"),
                     3: (0, 0, 0, 0, 0, 2, "D")}
    assert conversation_repair.repair(frame.limit(0), missing="lost").count() == 0
