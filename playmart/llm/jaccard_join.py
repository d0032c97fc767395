"""Exact Jaccard join of documents as a join in a metric space.

A document is the set of its word shingles; one minus the Jaccard similarity is a
metric. Sets that are near enough must share several of the first shingles of each in
any common order. Documents that share too few with all others together are near none;
among the rest, the least document of every such shingle becomes a pivot, and its region
is joined by all documents with that shingle: any two near documents meet in a region,
documents between regions being in several. Inside a region the distances to
its pivot decide by the triangle inequality which documents can still be near each
other; the rest is joined in the same way around further pivots until none is left.

Shingles are ordered by a sketch of how often they occur in the whole corpus, rarest
first, which keeps passages that many documents share from drawing them together. The
order changes the work, never the result. Documents with equal sets are joined once.

Rules: a null or empty text, or one without words, has no shingles and is near nothing;
a text with fewer words than a shingle is one shingle; repeated rows are linked with
each other; a null id is a document like any other. Sets are told apart by 64-bit
hashes; among a billion different ones, any two agree with a chance of 3 in 100.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.url_filter import fill_filter, passes
from playmart.operators.components import connected_components
from playmart.session import fresh_path

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Counters of the sketch, and the parts in which tasks hand them on.
COUNTERS, PARTS = 1 << 20, 64
# Largest number of documents of one region that are joined in one task.
REGION = 2_000


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    split = [(t or "").encode("utf-8", "replace").translate(_LOWER).split() for t in texts]
    flat = np.array([w for ws in split for w in ws] or [b""], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False)
    factor = np.uint64(0x9E3779B97F4A7C15)
    rolled = hashes
    for _ in range(words - 1):
        rolled = (rolled[:-1] * factor ^ (rolled[:-1] >> np.uint64(29))) + hashes[len(hashes) - len(rolled) + 1:]
    out, start = [], 0
    for ws in split:
        end = start + len(ws)
        if len(ws) >= words:
            out.append(np.unique(rolled[start:end - words + 1]))
        else:
            whole = blake2b(b"\n".join(ws), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64) if ws else np.empty(0, np.uint64))
        start = end
    return out


def set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _batches(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield part, shingle_sets(part.column(part.num_columns - 1).to_pylist(), words)


def summarise(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Per document its number of shingles and the key of its set, and the sketch of all shingles."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "key", "part", "counts"]
        counts = np.zeros(COUNTERS, np.int64)
        none = lambda size, kind: pa.nulls(size, kind)
        id_type = pa.int64()
        for part, sets in _batches(batches, words):
            id_type = part.column(0).type
            if sets:
                counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                 none(len(sets), pa.int32()), none(len(sets), pa.binary())], names=names)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [none(PARTS, id_type), none(PARTS, pa.int64()), none(PARTS, pa.int64()), pa.array(range(PARTS), pa.int32()),
                 pa.array([c.astype(np.int32).tobytes() for c in np.split(counts, PARTS)], pa.binary())], names=names)

    path = fresh_path(docs.sparkSession, "shingle-sets")
    docs.select("id", "text").mapInArrow(run, f"id {kind}, n long, key long, part int, counts binary").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in frame["counts"])
        return pd.DataFrame({"part": frame["part"][:1], "counts": [total.tobytes()]})

    total = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for part, counts in rows.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(
            add, "part int, counts binary").toLocalIterator():
        total[part] = np.frombuffer(counts, np.int64)
    return rows.where("part is null").select("id", "n", "key"), total.ravel()


def first_shingles(docs: DataFrame, sketch: np.ndarray, words: int, percent: int) -> DataFrame:
    """The rarest shingles of each set: (token, key, need).

    Of a set's ``n`` shingles, those that a near set may lack and a twentieth more are
    taken. A near set is alike in size, so it shares a few of them, ``need`` at least.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = shared.value, set()
        for _, sets in _batches(batches, words):
            keys, tokens, needs = [], [], []
            for s in sets:
                key = set_key(s) if len(s) else None
                if key is None or key in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                more = len(s) // 20
                take = min(len(s), len(s) - -(-percent * len(s) // 100) + 1 + more)
                order = np.lexsort((s, counts[(s % np.uint64(COUNTERS)).astype(np.int64)]))[:take]
                tokens.append(s[order].view(np.int64))
                keys.append(np.full(take, key, np.int64))
                # The near set may be smaller, and then takes fewer more.
                needs.append(np.full(take, 1 + percent * len(s) // 100 // 20, np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (tokens, keys, needs)],
                                                 names=["token", "key", "need"])

    path = fresh_path(docs.sparkSession, "first-shingles")
    docs.select("text").mapInArrow(run, "token long, key long, need int").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _pivots(tokens: DataFrame) -> DataFrame:
    """The least set of each shingle that several sets have."""
    both = tokens.groupBy("token").agg(F.min("key").alias("pivot"), F.max("key").alias("last"))
    return both.where("pivot < last").select("token", "pivot")


def join_region(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all near sets of a region: every near pair ends up in one component.

    Around each pivot, sets within the threshold t are linked to it. Only sets between t
    and 2t from the pivot can be near those, and only if the two distances differ by at
    most t; those pairs are tried around further pivots. Sets beyond 2t go on alone.
    """
    sizes = np.array([len(s) for s in sets])
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def common(pivot: int, others: np.ndarray) -> np.ndarray:
        """Shingles that each of the others shares with the pivot."""
        flat, own = np.concatenate([sets[i] for i in others]), sets[pivot]
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        ends = np.cumsum(sizes[others])
        total = np.concatenate([[0], np.cumsum(own[at] == flat)])
        return total[ends] - total[ends - sizes[others]]

    links = []

    def try_all(pivot: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Link what is near to the pivot; returns the distances and who is near."""
        shared = common(pivot, others)
        union = sizes[others] + sizes[pivot] - shared
        near = 100 * shared >= percent * union
        for i in others[near]:
            a, b = find(pivot), find(i)
            if a != b:
                root[a] = b
                links.append((int(keys[pivot]), int(keys[i])))
        return 1 - shared / union, near

    limit = 1 - percent / 100 + 1e-9
    left = np.argsort(keys, kind="stable")
    while len(left) > 1:
        pivot, others = left[0], left[1:]
        distance, near = try_all(pivot, others)
        ball, ring = others[near], others[~near & (distance <= 2 * limit)]
        away = dict(zip(others.tolist(), distance))
        for member in ball:
            window = np.array([i for i in ring if find(i) != find(member) and away[i] - away[member] <= limit], int)
            if len(window):
                try_all(member, window)
        left = others[~near]
    return links


def near_documents(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more: (id, n_shingles, component_id).

    ``component_id`` is the least id that can be reached over links.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    summary, sketch = summarise(docs, words)
    tokens = first_shingles(docs, sketch, words, percent)
    path = fresh_path(docs.sparkSession, "shared-shingles")
    tokens.join(_pivots(tokens).select("token"), "token").distinct().write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    enough = shared.groupBy("key").agg(F.count("*").alias("n"), F.max("need").alias("need")).where("n >= need")
    shared = shared.join(enough.select("key"), "key")
    members = shared.join(_pivots(shared), "token").select("pivot", "key").distinct().checkpoint()

    # The sets of all members, read again from one document each.
    # Copies are combined before they are shuffled.
    firsts = summary.groupBy("key").agg(F.min("id").alias("id"))
    wanted = firsts.join(members.select("key").distinct(), "key").checkpoint()
    level = fill_filter(wanted.select(F.col("id").alias("key")), wanted.count(), most_bytes=4 << 20)
    kept = docs.where(passes(docs.sparkSession, level)(*level.hash_columns(F.col("id"))))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _batches(batches, words):
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["key", "shingles"])

    # The filter lets a few more documents through, whose sets then meet no member.
    sets = (kept.select("text").mapInArrow(sets_of, "key long, shingles binary").dropDuplicates(["key"]))

    # A region too large for one task is joined part by part, each pair of parts once.
    large = members.groupBy("pivot").count().where(F.col("count") > REGION).select(
        "pivot", F.ceil(F.col("count") / (REGION // 2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    dealt = members.join(large, "pivot", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "pivot", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("pivot", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        found = join_region(frame["key"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = dealt.join(sets, "key").groupBy("pivot", "i", "j").applyInPandas(join, "a long, b long")
    # Both small sides are fixed before their joins, so that Spark can split a label that many copies share.
    groups = connected_components(links).select(F.col("node").alias("key"), "label").checkpoint()
    labelled = summary.join(groups, "key", "left").withColumn("label", F.coalesce("label", "key")).checkpoint()
    least = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("least")).checkpoint()
    return labelled.join(least, "label", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
