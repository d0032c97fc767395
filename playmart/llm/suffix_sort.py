"""Suffix sorting of large shards by induced sorting with disk-backed queues.

Suffixes that start lower than their predecessor (LMS suffixes) are sorted first; all
others follow from them in two sweeps over the alphabet. A sweep takes the suffixes of
one first character out of a queue in sorted order and files each preceding suffix in
the queue of its own first character, so every queue is only appended to and read once.
Queues that outgrow the memory limit continue in temporary files.
"""

from __future__ import annotations

import tempfile

import numpy as np

_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 260, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64th."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size + size // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:size], _powers[1][:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``data[start:end]``, equal for equal stretches; values below 260."""
    power, inverse = _power(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * power[:-1])])
    return (total[ends] - total[starts]) * inverse[starts]


class Queues:
    """A queue of suffix positions for each first character."""

    def __init__(self, size: int, memory: int):
        self.parts: list[list] = [[] for _ in range(size)]
        self.held, self.memory, self.file = 0, memory, None

    def push(self, chars: np.ndarray, positions: np.ndarray) -> None:
        """File positions under their characters, keeping their order."""
        order = np.argsort(chars, kind="stable")
        chars, positions = chars[order], positions[order]
        cuts = np.flatnonzero(np.diff(chars)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(chars)]):
            if end > start:
                self.parts[chars[start]].append(positions[start:end])
        self.held += positions.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self.file.tell(), len(part))
                    self.file.write(part.tobytes())
        self.held = 0

    def take(self, char: int) -> np.ndarray:
        parts, self.parts[char] = self.parts[char], []
        out = []
        for part in parts:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(8 * part[1]), np.int64)
            out.append(part)
        return np.concatenate(out) if out else np.empty(0, np.int64)


def _induce(text: np.ndarray, rising: np.ndarray, lms: np.ndarray, memory: int) -> np.ndarray:
    """All suffixes in order, from LMS suffixes in order."""
    size = int(text.max()) + 1
    seeds, falling, out = Queues(size, memory), Queues(size, memory), Queues(size, memory)
    seeds.push(text[lms], lms)
    low: list[list[np.ndarray]] = [[] for _ in range(size)]
    for char in range(size):
        wave, seed = falling.take(char), seeds.take(char)
        while len(wave):
            low[char].append(wave)
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            chars = text[before]
            wave = before[chars == char]
            falling.push(chars[chars > char], before[chars > char])
        before = seed[seed > 0] - 1
        falling.push(text[before], before)
    high: list[list[np.ndarray]] = [[] for _ in range(size)]
    high[text[-1]].append(np.array([len(text) - 1]))
    for char in range(size - 1, -1, -1):
        wave = out.take(char)
        while len(wave):
            high[char].append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            chars = text[before]
            wave = before[chars == char]
            out.push(chars[chars < char], before[chars < char])
        for part in reversed(low[char]):
            before = part[::-1]
            before = before[before > 0] - 1
            before = before[rising[before]]
            out.push(text[before], before)
    return np.concatenate([p for char in range(size) for p in (*low[char], *(h[::-1] for h in reversed(high[char])))])


def sort_suffixes(text: np.ndarray, depth: int, memory: int = 256 << 20) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` characters at least.

    ``text`` holds small integers below 260 and must end with a 0 that occurs nowhere else.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16)))
    # Equal neighbours rise or fall as the next unequal ones do.
    at = np.where(step != 0, np.arange(n - 1), n)[::-1]
    at = np.minimum.accumulate(at)[::-1]
    rising = np.ones(n, bool)
    rising[:-1] = step[np.minimum(at, n - 2)] > 0
    lms = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(lms) < 2:
        return _induce(text, rising, lms, memory)
    # Sorting from unsorted LMS suffixes orders the stretches between them.
    rank_of = np.full(n, -1, np.int64)
    rank_of[lms] = np.arange(len(lms))
    rough = _induce(text, rising, lms, memory)
    ordered = rank_of[rough[rank_of[rough] >= 0]]
    ends = np.minimum(np.append(lms[1:], n - 1) + 1, n)
    names = span_hashes(text, lms, ends)
    rank = np.empty(len(lms), np.int64)
    rank[ordered] = np.concatenate([[0], np.cumsum(names[ordered[1:]] != names[ordered[:-1]])])
    # The stretches, named by rank, form a shorter text; its suffixes are ranked by doubling.
    reach = 1
    while rank.max() < len(lms) - 1 and reach * 2 <= depth * 2:
        after = np.zeros(len(lms), np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (len(lms) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        reach *= 2
        if reach >= len(lms):
            break
    return _induce(text, rising, lms[np.argsort(rank, kind="stable")], memory)
