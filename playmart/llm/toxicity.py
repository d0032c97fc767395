"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

A lexicon of words that mark toxic texts is learned from labelled documents, and of stems
that do so whatever their ending, which find rare forms of a word. Each text is then described by a few numbers: how dense lexicon words are, how often the
reader is addressed close to one, and the rates of capitals, exclamation marks, other
punctuation and disguised lexicon words ("1d1ot"). Small trees are boosted on these,
and an increasing step function, fitted on labelled rows kept apart, turns their sum
into a probability.

Rules: a null text counts as empty and gets the score of a text without words; labels
that are null are left out, as are second labels of one document; without labels of
both kinds every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of a stem; the lexicon marks stems by a star at their end, which no word has.
STEM = 4
NEAR = 5
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous "
                          "votre vos tú ti tus usted ustedes vosotros".split())
# Signs that stand in for letters.
DISGUISE = str.maketrans("013457@$!|", "oieastasii")
# Signs around a word that need not stand for letters.
_AROUND = "!?.,:;\"'()*"
_UPPER = bytes(range(65, 91))
_MARKS = b"\"#%&'()*+,-./:;<=>@[\\]^_`{|}~$"
_TO_SPACE = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def plain_words(text: str) -> list[str]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACE).decode("utf-8").split()


def stem(word: str) -> str:
    return word[:STEM] + "*"


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense description of one text."""
    text = text or ""
    words, data = plain_words(text), text.encode("utf-8", "replace")
    n, size = max(1, len(words)), max(1, len(data))
    hits = [i for i, w in enumerate(words) if w in lexicon or stem(w) in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    # Only words that mix letters with digits or signs can be disguised.
    mixed = [w for w in text.lower().split() if not w.isalpha() and w[1:-1] and not w[1:-1].isalpha()]
    disguised = 0
    for w in mixed:
        bare = ["".join(c for c in form.translate(DISGUISE) if c.isalpha()) for form in {w, w.strip(_AROUND)}]
        disguised += (any(b in lexicon or stem(b) in lexicon for b in bare)
                      and not any(p in lexicon or stem(p) in lexicon for p in plain_words(w)))
    count = lambda signs: (len(data) - len(data.translate(None, signs))) / size
    return [100 * len(hits) / n, float(min(len(hits), 20)), float(len({words[i] for i in hits})),
            100 * near / n, 100 * disguised / n, count(_UPPER), count(b"!?"), count(_MARKS)]


def learn_lexicon(labelled: DataFrame, min_share: float = 0.005, min_docs: int = 4, ratio: float = 20.0,
                  limit: int = 10_000) -> frozenset[str]:
    """Words and stems at least ``ratio`` times as common among toxic texts; (text, toxic) rows, equal texts once.

    At most ``limit`` of them are kept, those in most toxic texts.
    """
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The words of few texts at a time, since lists of words take much more space than the texts.
        for batch in batches:
            for at in range(0, len(batch), 100):
                found = []
                for text, toxic in zip(batch["text"].iloc[at:at + 100], batch["toxic"].iloc[at:at + 100]):
                    words = set(plain_words(text or ""))
                    found += [(toxic, term) for term in words | {stem(w) for w in words if len(w) >= STEM}]
                yield pd.DataFrame(found, columns=["toxic", "term"])

    labelled = labelled.dropDuplicates(["text"])
    totals = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = (labelled.select("text", "toxic").mapInPandas(terms, "toxic int, term string").groupBy("term")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    marked = counts.where((F.col("t") >= max(min_docs, min_share * toxic))
                          & (F.col("t") * (clean + 1) >= ratio * toxic * (F.col("c") + 1)))
    return frozenset(r.term for r in marked.orderBy(F.desc("t"), "term").limit(limit).collect())


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: split features and thresholds by level, and leaf values."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    depth: int

    def raw(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3,
          penalty: float = 5.0) -> BoostedTrees:
    """Fit trees to the logistic loss, with splits at quantiles of each feature."""
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, 33)[:-1])) for col in x.T]
    binned = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T)])
    model, total = BoostedTrees([], depth), np.zeros(len(x))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
        node = np.zeros(len(x), int)
        for parent in range(2 ** depth - 1):
            rows, best = np.flatnonzero(node == parent), 1e-6
            g, h = gradient[rows], weight[rows]
            whole = g.sum() ** 2 / (h.sum() + penalty)
            for f, c in enumerate(cuts):
                gs = np.cumsum(np.bincount(binned[f, rows], g, len(c) + 1))[:len(c)]
                hs = np.cumsum(np.bincount(binned[f, rows], h, len(c) + 1))[:len(c)]
                gain = gs ** 2 / (hs + penalty) + (g.sum() - gs) ** 2 / (h.sum() - hs + penalty) - whole
                if len(gain) and gain.max() > best:
                    best, feature[parent], threshold[parent] = gain.max(), f, c[gain.argmax()]
            node[rows] = 2 * parent + 1 + (x[rows, feature[parent]] > threshold[parent])
        at = node - len(feature)
        leaf = rate * np.bincount(at, gradient, 2 ** depth) / (np.bincount(at, weight, 2 ** depth) + penalty)
        model.trees.append((feature, threshold, leaf))
        total += leaf[at]
    return model


def isotonic(raw: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The increasing function nearest to the labels: knots and their values."""
    blocks: list[list[float]] = []  # sum of labels, rows, least and greatest raw value
    values, at = np.unique(raw, return_inverse=True)
    for value, total, rows in zip(values, np.bincount(at, y), np.bincount(at)):
        blocks.append([total, rows, value, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, rows, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2], high]
    return (np.array([v for b in blocks for v in b[2:]]), np.repeat([b[0] / b[1] for b in blocks], 2))


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: BoostedTrees | None
    knots: tuple[np.ndarray, np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.trees is None or not len(x):
            return np.full(len(x), self.knots[1][0])
        return np.interp(self.trees.raw(x), *self.knots)


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents, at most ``max_labels`` of them, chosen by a hash of their id.

    Only the features of these rows reach the driver. Every fourth row is kept for calibration.
    """
    order = F.xxhash64(F.lit("label"), "id")
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
              .orderBy(order, "id").limit(max_labels))
    labelled = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                .join(F.broadcast(chosen), "id").select("id", "text", "toxic").checkpoint())
    lexicon = learn_lexicon(labelled)
    rows = labelled.select(F.pmod(order, F.lit(4)).alias("part"), "toxic",
                           feature_column(lexicon)(F.col("text")).alias("x")).toPandas()
    y = rows["toxic"].to_numpy(float)
    if len(set(y)) < 2:
        return ToxicityModel(lexicon, None, (np.zeros(1), np.array([y.mean() if len(y) else 0.0])))
    x, kept = np.array(rows["x"].tolist(), float), rows["part"].to_numpy() == 0
    if len(set(y[kept])) < 2 or len(set(y[~kept])) < 2:  # too few to keep some apart
        kept = np.zeros(len(y), bool)
    trees = boost(x[~kept], y[~kept])
    apart = kept if kept.any() else ~kept
    return ToxicityModel(lexicon, trees, isotonic(trees.raw(x[apart]), y[apart]))


def feature_column(lexicon: frozenset[str]):
    """A function of a text column that gives its features."""
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, lexicon))
    return described


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """The probability that ``text`` is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            x = np.array([features(t, known.lexicon) for t in texts], float)
            yield pd.Series(known.score(x), dtype=float)
    return score(text)
