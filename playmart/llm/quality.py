"""Quality scores by attention over the passages of a document.

A document is cut into passages, since junk often fills only part of a text. Every
passage is encoded by how kinds of characters follow each other in it and how often its
words repeat. A gated attention layer weighs the passages, and the weighted mean of
their codes gives the score. Labels exist for whole documents only: which passages
matter is learned together with what makes them good or bad.

Rules: a null text counts as empty; an empty text is one empty passage; the longest texts
have larger passages, not fewer words, so every text is read whole. Null labels are left
out, as are second labels of one document; without labels of both kinds every score is
the share of good labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 512
MAX_PASSAGES = 64
# Kinds of bytes: small letter, capital, digit, space, line end, sentence end, other mark, sign, part of a wider character.
KINDS = 9
_KIND = np.full(256, 7, np.uint8)
for _kind, _signs in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r\x0b\x0c", b".!?", b",;:'\"()-",
                                b"", range(128, 256)]):
    _KIND[list(_signs)] = _kind
WIDTH = KINDS * KINDS + 2


def encode_passages(text: str | None) -> np.ndarray:
    """One row for each passage: shares of pairs of kinds, share of repeated words, mean length of a word."""
    data = (text or "").encode("utf-8", "replace")
    size = max(PASSAGE_BYTES, -(-len(data) // MAX_PASSAGES))
    n = max(1, -(-len(data) // size))
    out = np.zeros((n, WIDTH), np.float32)
    if len(data) > 1:
        kinds = _KIND[np.frombuffer(data, np.uint8)].astype(np.int64)
        pairs = kinds[:-1] * KINDS + kinds[1:] + np.arange(len(data) - 1) // size * KINDS ** 2
        counts = np.bincount(pairs, minlength=n * KINDS ** 2).reshape(n, -1)
        out[:, :-2] = counts / np.maximum(1, counts.sum(1, keepdims=True))
    for i in range(n):
        words = data[i * size:(i + 1) * size].split()
        if words:
            out[i, -2:] = 1 - len(set(words)) / len(words), min(size / len(words), 50) / 50
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Codes, attention weights and scores; ``starts`` holds the first passage of each document."""
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ p["encode"] + p["shift"])
    value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
    s = (value * gate) @ p["attend"]
    a = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), sizes))
    a /= np.repeat(np.add.reduceat(a, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"sizes": sizes, "h": h, "value": value, "gate": gate, "a": a, "z": z,
            "score": _sigmoid(z @ p["judge"] + p["level"])}


def _gradient(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss by every parameter."""
    f = _forward(p, x, starts)
    h, value, gate, a, sizes = f["h"], f["value"], f["gate"], f["a"], f["sizes"]
    error = (f["score"] - y) / len(y)
    dz = np.repeat(error[:, None] * p["judge"], sizes, axis=0)
    da = (h * dz).sum(1)
    ds = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
    dmix = ds[:, None] * p["attend"]
    dvalue, dgate = dmix * gate * (1 - value ** 2), dmix * value * gate * (1 - gate)
    dh = (a[:, None] * dz + dvalue @ p["value"].T + dgate @ p["gate"].T) * (1 - h ** 2)
    return {"encode": x.T @ dh, "shift": dh.sum(0), "value": h.T @ dvalue, "gate": h.T @ dgate,
            "attend": (value * gate).T @ ds, "judge": f["z"].T @ error, "level": error.sum(keepdims=True)}


@dataclass
class QualityModel:
    """``parameters`` of the layers, or none if every text gets the score ``share``."""

    share: float
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    parameters: dict[str, np.ndarray] | None = None

    def _apply(self, texts: list[np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
        starts = np.cumsum([0, *map(len, texts[:-1])])
        return _forward(self.parameters, (np.concatenate(texts) - self.mean) / self.scale, starts), starts

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The score of each text, given as its encoded passages."""
        if not texts or self.parameters is None:
            return np.full(len(texts), self.share)
        return self._apply(texts)[0]["score"]

    def attention(self, text: np.ndarray) -> np.ndarray:
        """How much each passage of one text counts."""
        return self._apply([text])[0]["a"]


def train(texts: list[np.ndarray], y: np.ndarray, hidden: int = 16, epochs: int = 30, rate: float = 0.01,
          batch: int = 64, decay: float = 1e-4) -> QualityModel:
    """Fit all layers together by Adam; the same rows in the same order give the same model."""
    share = float(y.mean()) if len(y) else 0.0
    if len(set(y.tolist())) < 2:
        return QualityModel(share)
    passages = np.concatenate(texts)
    mean, scale = passages.mean(0), passages.std(0) + 0.01
    texts = [(t - mean) / scale for t in texts]
    rng = np.random.default_rng(11)
    shapes = {"encode": (WIDTH, hidden), "shift": (hidden,), "value": (hidden, hidden), "gate": (hidden, hidden),
              "attend": (hidden,), "judge": (hidden,), "level": (1,)}
    p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "level") else np.zeros(s) for k, s in shapes.items()}
    first, second, step = {k: 0.0 for k in p}, {k: 0.0 for k in p}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            part = [texts[i] for i in rows]
            g = _gradient(p, np.concatenate(part), np.cumsum([0, *map(len, part[:-1])]), y[rows])
            step += 1
            for k in p:
                slope = g[k] + decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                p[k] = p[k] - rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(share, mean, scale, p)


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 6_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Learn from labelled documents, at most ``max_labels`` of them, chosen by a hash of their id.

    Only their encoded passages reach the driver, at most 21 kB for each.
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode_passages(t).tobytes())

    order = F.xxhash64(F.lit("quality"), "id")
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
              .orderBy(order, "id").limit(max_labels))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("id", "label", encoded("text").alias("passages")).toPandas())
    rows = rows.sort_values(["id", "passages"]).drop_duplicates("id")
    texts = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in rows["passages"]]
    return train(texts, rows["label"].to_numpy(float))


def quality(model: QualityModel, text: Column) -> Column:
    """The probability that each text is good."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        # Few texts at a time, since the passages of long ones take space.
        parts = [model.score([encode_passages(t) for t in texts.iloc[at:at + 500]]) for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return scores(text)
