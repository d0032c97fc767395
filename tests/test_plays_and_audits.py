"""Play history, anonymous export and audits on literal rows. All rows are made up for the tests."""

import datetime as dt
import hashlib
import hmac
import json
import re

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import audits
from playmart.session import fresh_path
from playmart.sources import tables

START = 1_546_300_800_000  # 2019-01-01


def _root(spark, log=(), lines=(), csv=(), songs=()):
    root = fresh_path(spark, "test-rows")
    rows = {"activity_log": ([tuple(e.get(n) for n in schemas.EVENT.names) + ("log/a.json",) for e in log], schemas.ACTIVITY_LOG),
            "json_event_lines": ([("l.json", i, json.dumps(e)) for i, e in enumerate(lines)], schemas.RAW_LINES),
            "csv_event_lines": ([("event_data/2018-11-05-events-1.csv", i + 1, ",".join(str(e.get(c, "")) for c in schemas.CSV_HEADER))
                                 for i, e in enumerate(csv)], schemas.RAW_LINES),
            "song_records": ([(1, "AR1", None, None, "", artist, f"SO{i}", title, 100.5, 2000, "a.json", i)
                              for i, (artist, title) in enumerate(songs)], schemas.SONG_RECORDS)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _play(session=1, item=0, ts=START, **more):
    return {"sessionId": session, "itemInSession": item, "ts": ts, "page": "NextSong", "userId": "7", "level": "free",
            "song": "S", "artist": "A", "length": 100.0, **more}


def _repaired(text):
    def run(m):
        try:
            return m[0].encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            return m[0]
    return re.sub("[\x80-\xff]+", run, text)


def test_garbled_text_is_repaired_once(spark, root):
    twice = "Bløm".encode().decode("latin-1").encode().decode("latin-1")
    texts = ["BlÃ¸m", "Bløm", "Ã", "Ã¸ é Ã©é\nÃ©", twice, "", "日本", "日本".encode().decode("latin-1") + "ü", None]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in frame.select(audits.repair_encoding(F.col("text"))).collect()]
    assert got == [t and _repaired(t) if t is not None else None for t in texts] and got[0] == got[1] == "Bløm"

    expected = {}
    for table, artist, title, place in ((tables.song_records(spark, root), "artist_name", "title", 0),
                                        (tables.activity_log(spark, root).where("page = 'NextSong'"), "artist", "song", 1)):
        for r in table.select(artist, title).collect():
            for field, text in zip(("artist", "title"), r):
                if text is not None and _repaired(text) != text:
                    expected.setdefault((field, text, _repaired(text)), [0, 0])[place] += 1
    found = {tuple(r)[:3]: list(r)[3:] for r in audits.mis_encoded_text(spark, root).collect()}
    assert found == expected and found


def test_sessions_open_at_once(spark):
    spans = {1: [(0, 10_000), (4_000, 6_000), (10_000, 12_000)], 2: [(0, 1), (2, 3)], 3: [(5, 5), (5, 5), (5, 5)],
             4: [(0, 3 * 86_400_000), (86_400_000, 2 * 86_400_000 + 500)]}
    rows = [_play(session=10 * u + i, item=k, ts=t, userId=str(u)) for u, s in spans.items() for i, span in enumerate(s)
            for k, t in enumerate(span)] + [_play(session=10, item=5, ts=99, userId="")]
    got = {r.user_id: tuple(r)[1:] for r in audits.shared_account_report(spark, _root(spark, log=rows)).collect()}
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    assert got == {1: (3, 3, 2, at(4_000), 2.0), 3: (3, 3, 3, at(5), 0.0), 4: (2, 2, 2, at(86_400_000), 86_400.5)}


@pytest.mark.parametrize("items,expected", [([0, 1, 2], None), ([1, 2], (2, 1, 0)), ([0, 0, 5, 3, -1, None], (3, 3, 1))])
def test_holes_in_event_numbers(spark, items, expected):
    report = audits.lost_event_report(spark, _root(spark, log=[_play(item=i, page="Home") for i in items])).collect()
    assert [tuple(r) for r in report] == ([("activity_log", 1, *expected)] if expected else [])
