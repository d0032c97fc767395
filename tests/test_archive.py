"""The event archive and the merging of a stream's files. Events and lines are made up for the tests."""

import glob
import json
import os

from playmart import schemas
from playmart.functions.time import utc_date
from playmart.plans import archive
from playmart.session import fresh_path
from playmart.streaming import events as live

DAY = 86_400_000
START = 1_546_300_800_000  # 2019-01-01


def _event(session, item, ts, **more):
    return {"sessionId": session, "itemInSession": item, "ts": ts, "page": "NextSong", "userId": "7", "level": "free", **more}


def _log(spark, rows, name="log/a.json"):
    return spark.createDataFrame([tuple(e.get(n) for n in schemas.EVENT.names) + (name,) for e in rows], schemas.ACTIVITY_LOG)


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_merge_extends_only_dates_that_gain_events(spark):
    path = fresh_path(spark, "test-archive")
    stored = _log(spark, [_event(1, i, START + i * DAY) for i in range(3)])
    stored.withColumn("event_date", utc_date("ts")) \
        .write.partitionBy("event_date").parquet(path)
    before = _files(path)
    arrivals = _log(spark, [
        _event(1, 0, START + 2 * DAY),                                  # held already, on another date
        _event(2, 0, START + DAY + 5), _event(2, 0, START + 5 * DAY),   # one event sent twice: the first counts
        _event(3, 1, START + 9 * DAY), _event(None, 1, START), _event(4, None, START), _event(4, 2, None)])
    got = {str(r.event_date): tuple(r)[1:] for r in archive.merge_events(spark, arrivals, path).collect()}
    assert got == {"2019-01-01": (1, 0, 1), "2019-01-02": (1, 1, 2), "2019-01-03": (1, 0, 1), "2019-01-10": (0, 1, 1)}
    after = _files(path)
    assert before.items() <= after.items()
    assert {f.split("event_date=")[1][:10] for f in after.keys() - before.keys()} == {"2019-01-02", "2019-01-10"}
    again = archive.merge_events(spark, arrivals, path).collect()
    assert sum(r.rows_added for r in again) == 0 and _files(path) == after
    assert archive.merge_events(spark, arrivals.limit(0), path).count() == 4


def test_merged_files_hold_each_event_once_and_the_stream_goes_on(spark):
    landing, state = fresh_path(spark, "landing"), fresh_path(spark, "state")
    ckpt, table = os.path.join(state, "_checkpoint"), live.EventTable(state)

    def land(name, lines):
        rows = [(f"log/{name}.json", i, json.dumps(e)) for i, e in enumerate(lines)]
        for copy in ("", "-again"):  # every file is delivered twice
            spark.createDataFrame(rows, schemas.RAW_LINES).coalesce(1).write.parquet(os.path.join(landing, name + copy))

    def run():
        live.run_event_stream(spark, landing, state, ckpt, files_per_trigger=1)

    assert table.merge_files(spark).count() == 0
    for day in range(3):
        land(f"day{day}", [_event(day, i, START + (i % 2) * DAY) for i in range(10)] + [_event(day, 99, None)])
    run()
    stored = sorted(map(str, table.read(spark).collect()))
    report = {str(r.event_date): tuple(r)[1:] for r in table.merge_files(spark).collect()}
    assert report == {"2019-01-01": (15, 3, 1), "2019-01-02": (15, 3, 1), "None": (3, 3, 1)}
    assert sorted(map(str, table.read(spark).collect())) == stored
    files = _files(state)
    assert {tuple(r)[2:] for r in table.merge_files(spark).collect()} == {(1, 1)} and _files(state) == files

    land("day3", [_event(3, i, START + 5 * DAY) for i in range(4)] + [_event(3, 9, START)])
    spark.createDataFrame([("log/day0.json", i, json.dumps(_event(0, i, START + (i % 2) * DAY))) for i in range(10)],
                          schemas.RAW_LINES).write.parquet(os.path.join(landing, "day0-late-copy"))
    run()
    report = {str(r.event_date): tuple(r)[1:] for r in table.merge_files(spark).collect()}
    assert report == {"2019-01-01": (16, 2, 1), "2019-01-02": (15, 1, 1), "2019-01-06": (4, 1, 1), "None": (3, 1, 1)}
    assert table.read(spark).select("file_path", "line_no").distinct().count() == table.read(spark).count() == 38
    # Files above the target size stay apart.
    land("day4", [_event(4, i, START + 5 * DAY) for i in range(40)])
    run()
    assert {str(r.event_date): r.files_after for r in table.merge_files(spark, target_bytes=1).collect()}["2019-01-06"] == 2


def test_batches_read_few_files_and_survive_a_stop_after_a_merge(spark, monkeypatch):
    landing, state = fresh_path(spark, "landing"), fresh_path(spark, "state")
    ckpt, table = os.path.join(state, "_checkpoint"), live.EventTable(state)
    for n in range(10):
        lines = [(f"log/{n}.json", i, json.dumps(_event(n, i, START))) for i in range(5)]
        spark.createDataFrame(lines, schemas.RAW_LINES).coalesce(1).write.parquet(os.path.join(landing, f"{n}"))
    merge, read = live.EventTable.merge_files, []

    def stop_once(self, *args):
        merge(self, *args)
        if len(read) == 0:
            read.append(0)
            raise RuntimeError("stopped after the merge")

    new_events = live.EventTable.new_events

    def count_files(self, batch, batch_id):
        read.append(len(self.read(batch.sparkSession).inputFiles()))
        return new_events(self, batch, batch_id)

    monkeypatch.setattr(live.EventTable, "merge_files", stop_once)
    try:
        live.run_event_stream(spark, landing, state, ckpt, files_per_trigger=1, merge_every=2)
    except Exception as stopped:
        assert "stopped after the merge" in str(stopped)
    assert table.read(spark).count() == 10
    monkeypatch.setattr(live.EventTable, "new_events", count_files)
    live.run_event_stream(spark, landing, state, ckpt, files_per_trigger=1, merge_every=2)
    rows = table.read(spark).select("file_path", "line_no").collect()
    assert len(rows) == len(set(rows)) == 50
    assert len(read) == 10 and max(read) <= 2  # one merged file, and that of one batch since
