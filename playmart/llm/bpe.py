"""Byte-pair encoding of whole documents, with reuse of content-defined chunks.

A rolling hash over the bytes of a text decides where it is cut, so passages that
documents share are cut alike and their chunks are encoded once for all documents
of a task. A cut may fall inside a word, which changes how it is
encoded; the word across each join is therefore put together again and re-encoded,
reaching on over further chunks until both of its ends lie at white space, where
the encodings of both sides agree with that of the whole text.

Rules: a null text counts as empty; an empty text has no tokens; repeated rows
give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that end a word for the tokenizer whatever stands beside them.
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 16
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes, bits: int) -> list[int]:
    """End offsets of the chunks of ``data``: cuts where the hash of the last 16 bytes has ``bits`` zero bits."""
    if len(data) <= WINDOW:
        return [len(data)]
    raw = np.frombuffer(data, np.uint8)
    h = _GEAR[raw]
    for width, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35), (8, 0x27D4EB2F)):
        h = h[:-width] * np.uint32(factor) + h[width:]
    cuts = np.flatnonzero(h >> np.uint32(32 - bits) == 0) + WINDOW
    cuts = cuts[cuts < len(data)]
    cuts = cuts[(raw[cuts] & 0xC0) != 0x80]  # never inside a character
    return [*cuts.tolist(), len(data)]


class Memo(dict):
    """A mapping in two generations: what was not used since the last two turns is forgotten."""

    def __init__(self, limit: int, longest: int):
        super().__init__()
        self.limit, self.longest, self.older, self.long = limit, longest, {}, {}

    def __missing__(self, key: bytes):
        if key in self.long:
            return self.long[key]
        value = self[key] = self.older[key]
        return value

    def knows(self, key: bytes) -> bool:
        return key in self or key in self.older or key in self.long

    def learn(self, key: bytes, value) -> None:
        (self if len(key) <= self.longest else self.long)[key] = value

    def turn(self) -> None:
        """Between batches: forget long keys, and start a generation once this one is full."""
        self.long = {}
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()


class ChunkEncoder:
    """Encodes texts as ``tokenizers`` does, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, chunk_bits: int = 9, words: int = 500_000, chunks: int = 4_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_bits = chunk_bits
        self.words, self.chunks = Memo(words, 64), Memo(chunks, 8192)
        # A special token parts words encoded in one call; words with its first character go alone.
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                   if t.special and not (t.lstrip or t.rstrip or t.single_word) and t.content[0] not in t.content[1:]]
        self.mark_id, self.mark = special[0] if special else (None, "")
        self.tokens = None if self.tokenizer.decoder else [
            self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size(True))]

    def _encode_words(self, words: set[bytes]) -> None:
        new = [w for w in words if not self.words.knows(w)]
        alone = new if self.mark_id is None else [w for w in new if self.mark[0].encode() in w or len(w) > 64]
        for w in alone:
            ids = self.tokenizer.encode(w.decode("utf-8"), add_special_tokens=False).ids
            self.words.learn(w, np.array(ids, "<u4").tobytes())
        if len(alone) == len(new):
            return
        rest = list(set(new).difference(alone))
        groups = [rest[i:i + 200] for i in range(0, len(rest), 200)]
        mark = self.mark.encode()
        done = self.tokenizer.encode_batch_fast([mark.join(g).decode("utf-8") for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, done):
            ids = np.array(encoding.ids, "<u4")
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]):
                self.words.learn(word, raw[4 * start:4 * end])
                start = end + 1

    @staticmethod
    def _parts(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
        """The word part before the first white space, the whole words, the word part at the end.

        Without white space there are no words (None): the chunk is part of one word.
        """
        words = chunk.split()
        if len(words) == 1 and len(words[0]) == len(chunk):
            return chunk, None, b""
        head = words.pop(0) if words and chunk[0] not in SPACES else b""
        tail = words.pop() if words and chunk[-1] not in SPACES else b""
        return head, words, tail

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        self.words.turn()
        self.chunks.turn()
        cut = []
        for text in texts:
            data, start, pieces = (text or "").encode("utf-8", "replace"), 0, []
            for end in chunk_ends(data, self.chunk_bits):
                pieces.append(data[start:end])
                start = end
            cut.append(pieces)
        fresh = {p: self._parts(p) for p in {p for pieces in cut for p in pieces} if not self.chunks.knows(p)}
        joined = []  # for each text: words that run across joins, and the chunks after which they end
        for pieces in cut:
            steps, word = [], []
            for p in pieces:
                head, inner, tail = fresh.get(p) or self.chunks[p]
                word.append(head)
                if inner is not None:
                    steps += b"".join(word), p
                    word = [tail]
            joined.append([*steps, b"".join(word)])
        self._encode_words({w for _, inner, _ in fresh.values() for w in inner or ()}.union(
            *(steps[::2] for steps in joined)))
        for p, (head, inner, tail) in fresh.items():
            ids = None if inner is None else b"".join(map(self.words.__getitem__, inner))
            self.chunks.learn(p, (head, ids, tail))
        return [b"".join(self.chunks[s][1] if i % 2 else self.words[s] for i, s in enumerate(steps))
                for steps in joined]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokens is None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, numbers))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_bits: int = 9, decode: bool = True, words: int = 500_000) -> DataFrame:
    """Encode every text: (id, n_tokens, ids, decoded).

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is the text made
    from them again (null with ``decode=False``). The tokenizer file is read here and
    sent to the executors. Chunks are about ``2 ** chunk_bits`` bytes long. Each task
    remembers up to twice as many ``words``: fewer take less memory and more time.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # One for each task: what it remembers would otherwise stay in the worker beside later work.
        encoder = ChunkEncoder(shared.value, chunk_bits, words)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = encoder.encode(part.column(1).to_pylist())
                texts = [encoder.decode(x) if decode else None for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                    names=[id_col, "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens bigint, ids binary, decoded string")
