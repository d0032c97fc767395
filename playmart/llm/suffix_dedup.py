"""Removal of repeated passages: every byte that lies in a string seen earlier in the corpus.

A string of ``length`` bytes that starts earlier too (in a document with a smaller id,
or further ahead in the same one) is a repeat, and all of its bytes go. Strings are
judged on the texts as given and never run across documents.

The strings of a text are split into stretches by content: neighbouring strings belong
together while the short substring with the least hash (the first, if several are
equal) is the same one. No two strings of a stretch are equal, and equal strings have
the same least hash, so the corpus can be divided by it:

1. Stretches that are equal as a whole are repeats of the first of them. Most repeated
   text is found this way, from hashes alone; what repeats within a task is settled
   there, so that a passage held by a third of all documents sends one row a task.
2. Different stretches with one least hash may have some strings in common. Only their
   text is gathered into shards, whose suffixes are sorted (see ``suffix_sort``): equal
   strings then stand side by side, and all but the first are repeats.
3. A least hash of very many different stretches, such as those at the edges of a short
   passage that a third of all documents share, would fill one shard. Its strings are
   dealt out one by one, by hashes of the whole string, which equal strings share.

Rules: a null text counts as empty, a null id as the smallest; texts shorter than a
string stay whole; rows that repeat an id are taken for one document given twice and
get the same result. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.suffix_sort import sort_suffixes, span_hashes
from playmart.llm.url_filter import fill_filter, passes
from playmart.session import fresh_path

# Length of the substrings whose least hash divides the strings.
GRAM = 24
# Stretches that a task compares among themselves before it hands them on.
CHUNK = 400_000
# Different stretches with one least hash that are compared in one shard.
CROWD = 1_000


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes, built from runs of doubled lengths."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    done, covered, size = None, 0, 1
    while covered < width:
        if width & size:
            if done is None:
                done = h
            else:
                n = len(data) - covered - size + 1
                done = done[:n] * np.uint64(0xD6E8FEB86659FD93) ^ h[covered:covered + n] * np.uint64(0xA0761D6478BD642F)
                done ^= done >> np.uint64(29)
            covered += size
        n = max(0, len(h) - size)
        h = h[:n] * np.uint64(0xE7037ED1A0B428DB) ^ h[size:size + n] * np.uint64(0x8EBC6AF09C88C6E3)
        h ^= h >> np.uint64(31)
        size *= 2
    return done


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least hash, first start and last start + 1 of each stretch of neighbouring strings."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams, size, width = gram_hashes(data, GRAM), 1, length - GRAM + 1
    least = grams
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:len(least) - width + size], least[width - size:])
    # A string that begins with its least substring is the last to hold it.
    cuts = np.flatnonzero((least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])) + 1
    starts = np.concatenate([[0], cuts])
    return least[starts], starts, np.concatenate([cuts, [len(least)]])


def later_copies(keys: list[np.ndarray], place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of ``keys`` and then ``place``, and which of them have an earlier place than theirs for equal keys."""
    order = np.lexsort([*reversed(place), *reversed(keys)])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, np.logical_or.reduce([p[order] != p[first] for p in place])


def _rows(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _concat(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    table = pa.Table.from_batches(list(batches))
    return [c.to_numpy() for c in table.columns]


def _hash_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches by least hash: (h, g, id, start, stop); rows whose g is 0 and h even out tasks are known repeats."""
    def settle(found: list[tuple]) -> pa.RecordBatch:
        h, g, ids, start, stop = (np.concatenate(c) for c in zip(*found))
        order, late = later_copies([h, g], [ids, start])
        known = order[late]
        # Known repeats need no further comparison: a stretch number of 0 marks them, and they travel anywhere.
        h[known], g[known] = np.arange(len(known)) * 0x9E3779B1, 0
        return _rows({"h": h, "g": g, "id": ids, "start": start.astype(np.int32), "stop": stop.astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                h, start, stop = stretches(data, length)
                if len(h):
                    g = span_hashes(data, start, stop + length - 1) | np.uint64(1)
                    found.append((h.view(np.int64), g.view(np.int64), np.full(len(h), i, np.int64), start, stop))
                    held += len(h)
                if held >= CHUNK:
                    yield settle(found)
                    found, held = [], 0
        if found:
            yield settle(found)

    return docs.mapInArrow(run, "h long, g long, id long, start int, stop int")


def _compare_stretches(crowd: int):
    """Repeats among the stretches of a partition (h is null), and first stretches that differ from others of their h.

    ``crowded`` marks those of a least hash with more than ``crowd`` different stretches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        h, g, ids, start, stop = _concat(batches)
        known = g == 0
        yield _rows({"h": np.zeros(known.sum(), np.int64), "id": ids[known], "start": start[known], "stop": stop[known],
                     "repeat": np.ones(known.sum(), bool), "crowded": np.zeros(known.sum(), bool)})
        h, g, ids, start, stop = (c[~known] for c in (h, g, ids, start, stop))
        order, late = later_copies([h, g], [ids, start])
        h, g, ids, start, stop = (c[order] for c in (h, g, ids, start, stop))
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        kind = np.cumsum(new) - 1
        low, high = (f.reduceat(g, np.flatnonzero(new)) if len(g) else g for f in (np.minimum, np.maximum))
        out = late | (low != high)[kind]
        crowded = (np.bincount(kind, ~late) > crowd)[kind]
        yield _rows({"h": h[out], "id": ids[out], "start": start[out], "stop": stop[out], "repeat": late[out],
                     "crowded": crowded[out]})
    return run


def _deal_strings(length: int):
    """Rows for the shards: (h, id, start, text). Crowded stretches are dealt out string by string.

    Such a string has its own hash as ``h`` and no text, or an empty one if it repeats another string of this task.
    """
    names = ["h", "id", "start", "text"]

    def settle(found: list[tuple]) -> pa.RecordBatch:
        h, ids, start = (np.concatenate(c) for c in zip(*found))
        order, late = later_copies([h], [ids, start])
        # Known repeats travel anywhere.
        h = np.where(late, np.arange(len(h)) * 0x9E3779B1, h[order])
        return pa.RecordBatch.from_arrays(
            [pa.array(h), pa.array(ids[order]), pa.array(start[order].astype(np.int32)),
             pa.array([b"" if known else None for known in late.tolist()], pa.binary())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            crowded = batch.column("crowded")
            rest = batch.filter(pc.invert(crowded))
            yield pa.RecordBatch.from_arrays([rest.column(c) for c in names], names=names)
            part = batch.filter(crowded)
            for i, start, text in zip(*(part.column(c).to_pylist() for c in ("id", "start", "text"))):
                at = np.arange(len(text) - length + 1)
                h = span_hashes(np.frombuffer(text, np.uint8), at, at + length)
                found.append((h.view(np.int64), np.full(len(at), i, np.int64), start + at))
                held += len(at)
                if held >= CHUNK:
                    yield settle(found)
                    found, held = [], 0
        if found:
            yield settle(found)
    return run


def _sort_shard(length: int):
    """Repeated strings among the stretches of a shard, found side by side in suffix order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        size = pc.fill_null(pc.binary_length(table["text"]), -1).to_numpy()
        h, ids, start = (table[c].to_numpy() for c in ("h", "id", "start"))
        single = np.flatnonzero(size < 0)
        order, late = later_copies([h[single]], [ids[single], start[single]])
        again = np.concatenate([np.flatnonzero(size == 0), single[order[late]]])
        yield _rows({"id": ids[again], "start": start[again], "stop": start[again] + np.int32(1)})
        table = table.filter(pa.array(size > 0)).sort_by([("id", "ascending"), ("start", "ascending")])
        if not table.num_rows:
            return
        ids, start = table["id"].to_numpy(), table["start"].to_numpy()
        once = np.ones(len(ids), bool)
        once[1:] = (ids[1:] != ids[:-1]) | (start[1:] != start[:-1])
        ids, start = ids[once], start[once]
        texts = table["text"].filter(pa.array(once)).to_pylist()
        # Stretches are parted by 1, so that the text's order is that of the places in the corpus.
        sizes = np.array([len(t) + 1 for t in texts])
        text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 2
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        text[begins + sizes - 1] = 1
        whole = np.zeros(len(text) + 1, bool)  # where a string starts that ends within its stretch
        edges = np.zeros(len(text) + 1, np.int64)
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + sizes - length, -1)
        whole = np.cumsum(edges) > 0
        order = sort_suffixes(np.append(text, 0).astype(np.int16), length)
        order = order[whole[order]]
        value = span_hashes(text, order, order + length)
        new = np.ones(len(order), bool)
        new[1:] = value[1:] != value[:-1]
        first = np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
        repeated = np.zeros(len(text) + 1, bool)
        repeated[order[order != first]] = True
        turns = np.flatnonzero(np.diff(np.concatenate([[False], repeated])))
        begin, end = turns[::2], turns[1::2]
        at = np.searchsorted(begins, begin, side="right") - 1
        yield _rows({"id": ids[at], "start": (start[at] + begin - begins[at]).astype(np.int32),
                     "stop": (start[at] + end - begins[at]).astype(np.int32)})
    return run


def _spans(rows: DataFrame, *more: str) -> DataFrame:
    """The stretches of each document in one list; its length is bounded by the document's."""
    return rows.groupBy("id").agg(F.collect_list(F.struct("start", "stop", *more)).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """Take repeated strings of ``length`` bytes out of every text: (id, n_bytes, kept, removed).

    ``kept`` holds the bytes that are left, ``removed`` the byte offsets (end exclusive)
    of the runs taken out. ``crowd`` bounds the work of one task and never changes the result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings need at least {2 * GRAM} bytes")
    spark, smallest = docs.sparkSession, F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), smallest).alias("id"),
                       F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_path(spark, "repeats")
    (_hash_stretches(docs, length).repartition(parts, "h")
     .mapInArrow(_compare_stretches(crowd), "h long, id long, start int, stop int, repeat boolean, crowded boolean")
     .write.parquet(path))
    found = spark.read.parquet(path)

    # The text of differing stretches, cut out of the documents that hold them.
    differ = found.where("not repeat")
    holders = differ.select(F.col("id").alias("key")).distinct()
    level = fill_filter(holders, holders.count(), most_bytes=4 << 20)
    text = F.expr(f"substring(text, span.start + 1, span.stop - span.start + {length - 1})")
    shards = (docs.where(passes(spark, level)(*level.hash_columns(F.col("id")))).join(_spans(differ, "h", "crowded"), "id")
              .select("id", "text", F.explode("spans").alias("span"))
              .select("span.h", "id", "span.start", text.alias("text"), "span.crowded")
              .mapInArrow(_deal_strings(length), "h long, id long, start int, text binary").repartition(4 * parts, "h"))
    common = shards.mapInArrow(_sort_shard(length), "id long, start int, stop int")

    repeats = _spans(found.where("repeat").select("id", "start", "stop").unionByName(common))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, removed, sizes = [], [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs: list[list[int]] = []
                for a, b in sorted((s["start"], min(len(data), s["stop"] + length - 1)) for s in spans or ()):
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                edges = [0, *(e for r in runs for e in r), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(removed, shape)], names=["id", "n_bytes", "kept", "removed"])

    done = docs.join(repeats, "id", "left").select("id", "text", "spans").mapInArrow(
        cut, "id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    return done.select(F.when(F.col("id") != smallest, F.col("id")).alias(id_col), "n_bytes", "kept", "removed")
