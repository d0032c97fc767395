"""Incremental ingest next to batch loads, and the typing of JSON lines. All lines are made up for the test."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import jobs, star, staging
from playmart.session import fresh_path
from playmart.streaming.ingest import ingest_incremental


def _event(ts, user="7", level="free", page="NextSong", session=1, item=0):
    return {"ts": ts, "userId": user, "level": level, "page": page, "sessionId": session, "itemInSession": item,
            "song": "S", "artist": "A", "length": 100.5, "firstName": "F", "lastName": "L", "gender": "F"}


def _land(spark, landing, name, events):
    rows = [(f"log/{name}.json", i, json.dumps(e)) for i, e in enumerate(events)]
    spark.createDataFrame(rows, schemas.RAW_LINES).coalesce(1).write.parquet(os.path.join(landing, name))


def _log(spark, events):
    rows = [tuple(e.get(n) for n in schemas.EVENT.names) + ("log/batch.json",) for e in events]
    return spark.createDataFrame(rows, schemas.ACTIVITY_LOG)


@pytest.fixture
def loaded(spark):
    """A star schema with one paid user, and a landing folder for its stream."""
    location, namespace = fresh_path(spark, "ingest"), f"ingest_{uuid.uuid4().hex[:8]}"
    records = spark.createDataFrame([(1, "AR1", None, None, "", "A", "SO1", "S", 100.5, 2000, "a.json", 0)],
                                    schemas.SONG_RECORDS)
    jobs.run_upsert(spark, records, _log(spark, [_event(5_000, level="paid")]), namespace, location)
    landing = fresh_path(spark, "landing")

    def stream():
        return ingest_incremental(spark, landing, namespace, location, os.path.join(location, "_checkpoint"))
    return namespace, location, landing, stream


def test_stream_and_batch_loads_share_tables_and_ids(spark, loaded):
    ns, location, landing, stream = loaded
    _land(spark, landing, "a", [_event(9_000, page="Home")])  # the first batch holds no play
    assert stream().count() == 0
    _land(spark, landing, "b", [_event(1_000, level="free"), _event(None, user="8"), _event(6_000, user="9")])
    added = stream()
    assert added.count() == 3 and added.where("start_time is null").count() == 1
    assert {r.song_id for r in added.collect()} == {"SO1"}
    jobs.merge_log(spark, _log(spark, [_event(7_000, user="9", level="paid")]), ns, location)
    _land(spark, landing, "c", [_event(8_000, user="9", level="free")])
    assert stream().count() == 4
    ids = sorted(r.songplay_id for r in spark.table(f"{ns}.songplays").collect())
    assert ids == [1, 2, 3, 4, 5, 6]
    # The late event of user 7 does not undo the level that a later play set.
    assert {r.user_id: r.level for r in spark.table(f"{ns}.users").collect()} == {7: "paid", 8: "free", 9: "free"}


def test_load_applied_again_adds_nothing(spark, loaded):
    ns, location, _, _ = loaded
    log = _log(spark, [_event(6_000), _event(7_000)])
    first = sorted(map(tuple, jobs.merge_log(spark, log, ns, location, load="x").collect()), key=str)
    again = sorted(map(tuple, jobs.merge_log(spark, log, ns, location, load="x").collect()), key=str)
    assert first == again
    assert spark.table(f"{ns}.songplays").count() == 3


def test_large_session_ids_reach_the_facts(spark):
    log = _log(spark, [_event(5_000, session=3_000_000_000)])
    songs = spark.createDataFrame([], schemas.SONG_RECORDS)
    events, records = staging.stage_events(log)[0], staging.stage_songs(songs)[0]
    assert star.plays_warehouse(events, records).first().session_id == 3_000_000_000
    checked = star.plays_checked(events, records).first()
    assert checked.session_id == 3_000_000_000 and checked.songplay_id
