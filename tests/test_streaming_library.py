"""Streaming over landed line files: each line once across duplicate deliveries and restarts.

Lines are made up for the test.
"""

import json
import os

from pyspark.sql import functions as F

from playmart import schemas
from playmart.session import fresh_path
from playmart.streaming import events as live


def _line(sid, item, ts, page="NextSong", uid="7", level="free", length=100.0):
    return json.dumps({"sessionId": sid, "itemInSession": item, "ts": ts, "page": page, "userId": uid,
                       "level": level, "length": length, "song": "S", "artist": "A"})


def _land(spark, landing, name, rows):
    df = spark.createDataFrame(rows, schemas.RAW_LINES)
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def test_stream_applies_each_line_once_across_redelivery_and_restart(spark):
    landing = fresh_path(spark, "landing")
    state = fresh_path(spark, "state")
    ckpt = os.path.join(state, "_checkpoint")
    day1 = [("log/2019-01-01-events.json", i, _line(1, i, 1546300800000 + i * 60_000)) for i in range(5)]
    day1.append(("log/2019-01-01-events.json", 5, '{"sessionId": 1, "cut'))
    day2 = [("log/2019-01-02-events.json", i, _line(2, i, 1546387200000 + i * 60_000, level="paid"))
            for i in range(3)]
    _land(spark, landing, "a", day1)
    live.run_event_stream(spark, landing, state, ckpt)
    _land(spark, landing, "b", day1[:3])      # the first day's file delivered again, in part
    _land(spark, landing, "c", day2)
    live.run_event_stream(spark, landing, state, ckpt)
    events = live.clean_events(live.EventTable(state), spark)
    assert events.count() == 8
    assert events.select("file_path", "line_no").distinct().count() == 8
    store = live.PartialStore(os.path.join(state, "partials"))
    sessions = {r.session_id: (r.events, r.plays) for r in live.session_summary(store, spark).collect()}
    assert sessions == {1: (5, 5), 2: (3, 3)}
    hours = {r.window_start: r.events for r in live.plays_per_hour(store, spark).collect()}
    assert sum(hours.values()) == 8
    active = live.active_users(store, spark).where(F.col("paid_users") > 0).count()
    assert active == 2  # three paid events within one five-minute slot fall in two windows
    bad = spark.read.parquet(os.path.join(state, "quarantine")).collect()
    assert [(r.file_path, r.line_no) for r in bad] == [("log/2019-01-01-events.json", 5)]


def test_lines_of_one_file_are_parsed_by_all_tasks(spark, monkeypatch):
    parse, tasks = live.json_lines.parse_events, []

    def count_tasks(lines):
        tasks.append(lines.rdd.getNumPartitions())
        return parse(lines)

    monkeypatch.setattr(live.json_lines, "parse_events", count_tasks)
    # Made-up log lines, one of them repeated and one of them broken.
    rows = [("a.json", n, f'{{"ts": {n}, "page": "Home"}}') for n in [*range(20), 3]] + [("a.json", 20, "{broken")]
    table = live.EventTable(fresh_path(spark, "test-one-file"))
    new = table.apply(spark.createDataFrame(rows, schemas.RAW_LINES).coalesce(1), 0)
    assert sorted((r["line_no"], r["ts"]) for r in new.collect()) == [(n, n) for n in range(20)]
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))] and tasks[0] > 1
    assert spark.read.parquet(table.quarantine_path).count() == 1
