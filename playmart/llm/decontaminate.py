"""Benchmark decontamination: one scan of each text for all passages of all test items.

Items and documents are normalised alike: A-Z lower-cased, then split into words of
digits, letters and non-ASCII characters. Every run of ``window`` words of an item is
a pattern (an item with fewer words is one pattern). All patterns form one Aho-Corasick
automaton, which reads each document once however many items there are. Matches are
traced back to words and to character offsets of the original text.

Rules: a null or empty text has no words and is clean; an item without words never
matches; repeated items count once per id; repeated documents give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def item_windows(items, window: int) -> dict[str, list[str]]:
    """Each distinct pattern with the ids of the items that hold it; ``items`` are (id, text) pairs."""
    patterns: dict[str, set[str]] = {}
    for item, text in items:
        words = normalised_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" %s " % b" ".join(words[i:i + window])
            patterns.setdefault(pattern.decode("latin-1"), set()).add(str(item))
    return {p: sorted(ids) for p, ids in patterns.items()}


class Scanner:
    """The automaton over all patterns."""

    def __init__(self, patterns: dict[str, list[str]]):
        import ahocorasick
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), ids))
        if patterns:
            self.automaton.make_automaton()
        self.empty = not patterns

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[dict]]:
        """Words, words inside a match, ids of matching items, and spans of the original text."""
        words = normalised_words(text)
        if self.empty or not words:
            return len(words), 0, [], []
        # One character per byte, so that the automaton's offsets are byte offsets.
        line = (b" %s " % b" ".join(words)).decode("latin-1")
        found = list(self.automaton.iter(line))
        if not found:
            return len(words), 0, [], []
        gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        edges = np.zeros(len(words) + 1, np.int64)
        for end, (length, _) in found:
            edges[np.searchsorted(gaps, end - length + 1)] += 1
            edges[np.searchsorted(gaps, end)] -= 1
        hit = np.cumsum(edges)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in turns.reshape(-1, 2)]
        return len(words), int(hit.sum()), sorted({i for _, (_, ids) in found for i in ids}), spans


def share_windows(items: DataFrame, window: int = 10, item_col: str = "item_id", text_col: str = "text",
                  max_item_bytes: int = 64 << 20) -> Broadcast:
    """Send the patterns of all test items to the executors.

    Their total size is checked first: above ``max_item_bytes`` this raises, and the
    items should be given in parts.
    """
    chosen = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_item_bytes:
        raise ValueError(f"the test items hold {size} bytes of text; give at most {max_item_bytes} at a time")
    return items.sparkSession.sparkContext.broadcast(item_windows(chosen.toLocalIterator(), window))


def hit_words(text: Column, patterns: Broadcast) -> Column:
    """How many words of ``text`` lie inside a passage of a test item."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(patterns.value)
        for texts in batches:
            yield pd.Series([scanner.scan(t)[1] for t in texts], dtype="int64")
    return count(text)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: (id, n_words, n_hit, items, spans).

    ``items`` lists the matching test items as sorted strings; ``spans`` holds the
    matched passages as code point offsets (end exclusive) into the original text.
    """
    patterns = share_windows(items, window, item_col, item_text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(patterns.value)
        for batch in batches:
            rows = [scanner.scan(t.as_py()) for t in batch.column(1)]
            n_words, n_hit, ids, spans = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(ids, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=[id_col, "n_words", "n_hit", "items", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, n_hit bigint, items array<string>, "
             "spans array<struct<start: bigint, end: bigint>>")
