"""Repair of damaged conversations: the cheapest edits that give an orderly exchange of turns.

A conversation is in order if it is empty, or if an optional turn of the system is
followed by turns of user and assistant in alternation, ending with the assistant (roles
count by their first letter). Turns may be kept, given another role, or deleted, and
empty ones inserted. Blank turns and repeats of an earlier turn must go; keeping a turn
that breaks off costs as much as an insertion.

Spark deals the turns by conversation and sorts them, and one pass over the sorted rows
finds the edits by dynamic programming over four states. The state lives on between Arrow
batches, so a conversation may be longer than memory: each turn leaves a backpointer of
four bytes, which spill to a file of the task, and the digest of the repaired text is
kept for each state while rows pass by.

Rules: a null role or text counts as one space, a null turn number comes first, and turns
with one number are taken by role, then text. A turn with an empty role needs another
role. Of several cheapest repairs the one whose edits sort first is taken. Rows marked as
missing only say that their conversation exists.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
# Costs of edits: keep, change the role, delete, insert; the last also of a turn left broken off.
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
# States by the last role: nothing yet, system, user, assistant. Complete in the first and the last.
STATES, COMPLETE = range(4), (0, 3)
FOLLOWS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
OTHER_ROLE = {0: 2, 1: 2, 2: 3, 3: 2}  # the state that an inserted or changed turn leads to
ROLE = {2: b"user", 3: b"assistant"}
NEVER = 1 << 30
# A state this much dearer than another cannot win, since inserting and deleting turns leads there for less.
HOPELESS = 3 * INSERT


def _inserted(state: int) -> list[tuple[int, str, int]]:
    """Where up to two insertions lead from a state: (state, edits, cost)."""
    one = OTHER_ROLE[state]
    return [(state, "", 0), (one, "I", INSERT), (OTHER_ROLE[one], "II", 2 * INSERT)]


class Steps:
    """What one turn does to the costs of all states, worked out once for each situation.

    A situation holds the costs above the least one and the order of the edits that led to
    each state. Edits of different states never begin alike, so their order decides ties.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        # (next situation, rise of the least cost, for each state: the state before and its edits)
        self.known: list[tuple[tuple, int, tuple]] = []

    def take(self, situation: tuple, turn: tuple[str, bool, bool]) -> int:
        """The number of the step for a turn: (first letter of the role, must it go, does it break off)."""
        key = (situation, turn)
        if key not in self.numbers:
            self.numbers[key] = len(self.known)
            self.known.append(self._work_out(situation, turn))
        return self.numbers[key]

    @staticmethod
    def _work_out(situation: tuple, turn: tuple[str, bool, bool]) -> tuple[tuple, int, tuple]:
        (costs, order), (letter, must_go, broken) = situation, turn
        ways: dict[int, list] = {}
        for before in STATES:
            if costs[before] == NEVER:
                continue
            for state, edits, cost in _inserted(before):
                cost += costs[before]
                ways.setdefault(state, []).append((cost + DELETE, order[before], edits + "D", before))
                if must_go:
                    continue
                extra = INSERT if broken else 0
                if (letter, state) in FOLLOWS:
                    ways.setdefault(FOLLOWS[letter, state], []).append(
                        (cost + KEEP + extra, order[before], edits + "K", before))
                ways.setdefault(OTHER_ROLE[state], []).append((cost + REROLE + extra, order[before], edits + "R", before))
        best = {state: min(found) for state, found in ways.items()}
        least = min(way[0] for way in best.values())
        best = {state: way for state, way in best.items() if way[0] <= least + HOPELESS}
        places = {state: place for place, state in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
        return ((tuple(best[s][0] - least if s in best else NEVER for s in STATES),
                 tuple(places.get(s, 0) for s in STATES)), least,
                tuple((best[s][3], best[s][2]) if s in best else None for s in STATES))


class Trail:
    """Numbers written in order and read backwards; full blocks go to a file that ends with the task."""

    BLOCK = 1 << 20

    def __init__(self):
        self.last, self.file, self.blocks = array("I"), None, 0

    def append(self, number: int) -> None:
        self.last.append(number)
        if len(self.last) == self.BLOCK:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            self.last.tofile(self.file)
            self.last, self.blocks = array("I"), self.blocks + 1

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.last)
        for block in reversed(range(self.blocks)):
            self.file.seek(block * self.BLOCK * self.last.itemsize)
            numbers = array("I")
            numbers.fromfile(self.file, self.BLOCK)
            yield from reversed(numbers)


class Conversation:
    """The repair of one conversation, turn by turn."""

    START = ((0, NEVER, NEVER, NEVER), (0, 0, 0, 0))

    def __init__(self, steps: Steps):
        self.steps, self.situation, self.cost, self.trail = steps, self.START, 0, Trail()
        self.digests = [hashlib.sha256(), None, None, None]
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.letter = 0, None
        self.numbers = [None, None, 0]  # least, greatest and count of different turn numbers

    def _line(self, digest, state: int, role: bytes, text: bytes):
        """A digest with one more line; state 0 is that of an empty text."""
        digest = digest.copy()
        digest.update(b"%s%s:%s" % (b"\n" if state else b"", role, text))
        return digest

    def _insert(self, digest, state: int, edits: str):
        for edit in edits:
            if edit == "I":
                digest, state = self._line(digest, state, ROLE[OTHER_ROLE[state]], b""), OTHER_ROLE[state]
        return digest, state

    def add(self, number: int | None, role: str, text: str, fault: str | None) -> None:
        """Take the next turn; ``number`` is null for turns without one."""
        if number is not None and number != self.numbers[1]:
            first, _, count = self.numbers
            self.numbers = [number if first is None else first, number, count + 1]
        letter = role[:1]
        self.illegal += self.letter is not None and self.letter + letter not in ("su", "ua", "au")
        self.letter = letter
        if fault:
            self.faults[fault] += 1
        step = self.steps.take(self.situation, (letter if letter in ("s", "u", "a") else "",
                                                fault in ("blank", "duplicate"), fault == "truncated"))
        self.trail.append(step)
        self.situation, rise, back = self.steps.known[step]
        self.cost += rise
        old, self.digests = self.digests, [None] * 4
        for state, way in enumerate(back):
            if way:
                digest, before = self._insert(old[way[0]], *way)
                if way[1][-1] != "D":
                    digest = self._line(digest, before, role.encode() if way[1][-1] == "K" else ROLE[state],
                                        text.encode("utf-8", "replace"))
                self.digests[state] = digest

    def finish(self) -> tuple:
        """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest of the repaired text)."""
        costs, order = self.situation
        cost, _, edits, state = min((costs[s] + cost, order[s], edits, s) for s in STATES if costs[s] != NEVER
                                    for end, edits, cost in _inserted(s) if end in COMPLETE)
        digest, _ = self._insert(self.digests[state], state, edits)
        audit = bytearray(edits[::-1].encode())
        for step in self.trail.backwards():
            state, edits = self.steps.known[step][2][state]
            audit += edits[::-1].encode()
        audit.reverse()
        first, last, count = self.numbers
        gaps = 0 if first is None else last - first + 1 - count
        return (gaps, *self.faults.values(), self.illegal, self.cost + cost, audit.decode(), digest.hexdigest())


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def judge_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", missing: str | None = None) -> DataFrame:
    """Turns as (id, turn, role, text, missing, fault); the first fault counts: blank, duplicate or truncated.

    ``missing`` names a column that is true for rows that only tell of their conversation.
    Repeats are found by a digest of role and text within a conversation, so no task holds
    the texts of a conversation.
    """
    gone = F.coalesce(F.col(missing), F.lit(False)) if missing else F.lit(False)
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
                        gone.alias("missing"))
    same = F.sha2(F.encode(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), "UTF-8"), 256)
    again = F.row_number().over(Window.partitionBy("id", same, "missing").orderBy(F.col("turn").asc_nulls_first())) > 1
    rest = F.rtrim("text", F.lit(SPACES))
    return rows.withColumn("fault", F.when(F.col("missing"), None).when(rest == "", "blank").when(again, "duplicate")
                           .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows of a conversation in one partition, one after the other."""
    return rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text",
                                                       F.col("fault").eqNullSafe("duplicate"))


def repair(turns: DataFrame, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """One row for each conversation with its faults and the cheapest repair.

    Returns (id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow
    each other. ``audit`` holds one letter for each edit in order: Keep, Rerole, Delete or
    Insert; ``repaired_turns`` carries it out. The digest is that of the repaired lines
    ``role:text``, joined by newlines. Other ``columns`` are those of ``judge_turns``.
    """
    judged = judge_turns(turns, id_col, **columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, current, state = Steps(), None, None
        for batch in batches:
            done = []
            for key, known, turn, role, text, missing, fault in zip(*(batch[c] for c in batch)):
                if state is None or key != current:
                    if state:
                        done.append((current, *state.finish()))
                    current, state = key, Conversation(steps)
                if not missing:
                    state.add(turn if known else None, role, text, fault)
            yield pd.DataFrame(done, columns=["id", *REPORT])
        if state:
            yield pd.DataFrame([(current, *state.finish())], columns=["id", *REPORT])

    rows = _in_order(judged).select(F.col("id").cast("string"), F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)),
                                    "role", "text", "missing", "fault")
    rows = rows.toDF("id", "known", "turn", "role", "text", "missing", "fault")
    done = rows.mapInPandas(run, "id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                 "cost long, audit string, repaired_sha256 string")
    return done.select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), *REPORT)


def repaired_turns(turns: DataFrame, report: DataFrame, id_col: str = "conv_id", **columns: str) -> DataFrame:
    """The turns of every repaired conversation: (id, place, role, text), with places from 1.

    Carries out the ``audit`` of ``repair`` in one more pass over the sorted turns.
    """
    judged = judge_turns(turns, id_col, **columns).where(~F.col("missing"))
    plans = report.select(F.col(id_col).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(True).alias("missing"), F.lit(None).cast("string").alias("fault"))
    rows = judged.unionByName(plans).repartition("id").sortWithinPartitions(
        "id", F.desc("missing"), F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").eqNullSafe("duplicate"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, state, place = "", 0, 0, 0
        for batch in batches:
            done = []

            def put(key, role: str, text: str) -> None:
                nonlocal place
                place += 1
                done.append((key, place, role, text))

            def insert(key) -> None:
                nonlocal at, state
                while audit[at:at + 1] == "I":
                    at, state = at + 1, OTHER_ROLE[state]
                    put(key, ROLE[state].decode(), "")

            for key, role, text, plan in zip(*(batch[c] for c in batch)):
                if plan:
                    audit, at, state, place = text, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        state = FOLLOWS[role[:1], state]
                        put(key, role, text)
                    elif edit == "R":
                        state = OTHER_ROLE[state]
                        put(key, ROLE[state].decode(), text)
                insert(key)
            yield pd.DataFrame(done, columns=["id", "place", "role", "text"])

    done = rows.select(F.col("id").cast("string"), "role", "text", "missing").mapInPandas(
        run, "id string, place long, role string, text string")
    return done.select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), "place", "role", "text")
