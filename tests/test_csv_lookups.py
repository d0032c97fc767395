"""CSV parsing and the keyed lookup tables, against a plain-Python parse of the same lines."""

import csv

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import lookups, staging
from playmart.sources import tables
from tests.compare import _norm


def _python_events(spark, root):
    """Parse every CSV line with Python's csv module: the slow, obvious version."""
    rows = tables.csv_event_lines(spark, root).collect()
    good, bad = [], []
    types = dict(schemas.CSV_EVENT_COLUMNS)
    names = [n for n, _ in schemas.CSV_EVENT_COLUMNS]
    for r in rows:
        if r.line_no == 0:
            continue
        fields = next(csv.reader([r.line], strict=True), []) if r.line else [""]
        if len(fields) != 17 or r.line.count('"') % 2:
            bad.append((r.file_path, r.line_no))
            continue
        out, ok = [], True
        for n, v in zip(names, fields):
            if v == "":
                out.append(None)
                continue
            t = types[n]
            try:
                if t in ("int", "bigint"):
                    if not v.strip().lstrip("+-").isdigit():
                        raise ValueError(v)
                    out.append(int(v))
                elif t == "double":
                    out.append(float(v))
                else:
                    out.append(v)
            except ValueError:
                ok = False
                break
        if ok:
            good.append(tuple(out) + (r.file_path, r.line_no))
        else:
            bad.append((r.file_path, r.line_no))
    return names, good, bad


@pytest.fixture(scope="module")
def parsed(spark, root):
    return _python_events(spark, root)


def test_stage_csv_events_matches_python_parse(spark, root, parsed):
    names, good, bad = parsed
    got = staging.stage_csv_events(spark, root).select(*names, "source_file", "line_no").collect()
    def key(row):
        return tuple((x is None, str(x)) for x in row)
    assert sorted((tuple(_norm(x) for x in r) for r in got), key=key) == \
        sorted((tuple(_norm(x) for x in g) for g in good), key=key)
    q = staging.parse_csv_events(tables.csv_event_lines(spark, root))[1]
    assert sorted((r.source_file, r.line_no) for r in q.collect()) == sorted(bad)


def test_lookup_tables_keep_last_row_per_key(spark, root, parsed):
    names, good, _ = parsed
    ix = {n: i for i, n in enumerate(names + ["source_file", "line_no"])}
    plays = [g for g in good if g[ix["artist"]] is not None]
    plays.sort(key=lambda g: (g[ix["source_file"]], g[ix["line_no"]]))
    want = {}
    for g in plays:
        if g[ix["session_id"]] is None or g[ix["item_in_session"]] is None:
            continue
        want[(g[ix["session_id"]], g[ix["item_in_session"]])] = (g[ix["artist"]], g[ix["song"]])
    got = {(r.session_id, r.item_in_session): (r.artist, r.song_title)
           for r in lookups.plays_by_session(spark, root).collect()}
    assert got == want
    listeners = {}
    for g in plays:
        if g[ix["song"]] is None or g[ix["user_id"]] is None:
            continue
        listeners[(g[ix["song"]], g[ix["user_id"]])] = (g[ix["first_name"]], g[ix["last_name"]])
    got = {(r.song_title, r.user_id): (r.first_name, r.last_name)
           for r in lookups.listeners_by_song(spark, root).collect()}
    assert got == listeners


def test_lookup_tables_are_laid_out_in_key_order(spark, root):
    t = lookups.plays_by_session(spark, root)
    rows = t.withColumn("_p", F.spark_partition_id()).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r._p, []).append((r.session_id, r.item_in_session))
    ranges = []
    for p in sorted(by_part):
        keys = by_part[p]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_point_lookups(spark, root):
    by_session = lookups.plays_by_session(spark, root)
    s = by_session.agg(F.min("session_id")).first()[0]
    i = by_session.where(F.col("session_id") == s).agg(F.min("item_in_session")).first()[0]
    assert lookups.song_at_position(spark, root).collect() == \
        lookups.song_at(by_session, s, i).collect()
    pl = lookups.session_playlist(spark, root).collect()
    items = [r.item_in_session for r in pl]
    assert items == sorted(items)
    ls = lookups.song_listeners(spark, root).collect()
    assert [r.user_id for r in ls] == sorted(r.user_id for r in ls)
    assert len({r.song_title for r in ls}) <= 1
