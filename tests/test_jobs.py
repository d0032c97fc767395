"""End-to-end loads: contents, reruns, round trips and failure rules."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from playmart.operators.quality import Check, QualityCheckError
from playmart.plans import jobs, lookups, star
from playmart.session import fresh_path
from playmart.sources import tables
from tests.compare import data_root


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple(map(str, t)))


def test_upsert_load_matches_dimensions_and_rerun_appends_plays(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-upsert")
    first = {r.table_name: r.row_count for r in jobs.run_upsert(spark, rec, log, ns, loc).collect()}
    assert _rows(spark.table(f"{ns}.songs")) == _rows(star.dim_songs_first(spark, small))
    assert _rows(spark.table(f"{ns}.users")) == _rows(star.dim_users_latest_level(spark, small))
    assert _rows(spark.table(f"{ns}.songplays")) == _rows(star.fact_plays_upsert(spark, small))
    second = {r.table_name: r.row_count for r in jobs.run_upsert(spark, rec, log, ns, loc, create=False).collect()}
    for t in ["songs", "artists", "users", "time"]:
        assert second[t] == first[t]
    assert second["songplays"] == 2 * first["songplays"]
    ids = spark.table(f"{ns}.songplays").agg(F.min("songplay_id"), F.max("songplay_id"),
                                            F.count_distinct("songplay_id")).first()
    assert (ids[0], ids[1], ids[2]) == (1, second["songplays"], second["songplays"])


def test_warehouse_and_checked_loads(spark, small):
    counts = {r.table_name: r.row_count for r in jobs.warehouse_star_load(spark, small).collect()}
    assert counts["songplays"] == star.fact_plays_warehouse(spark, small).count()
    assert counts["time"] == star.dim_time_seconds(spark, small).count()
    counts = {r.table_name: r.row_count for r in jobs.checked_star_load(spark, small).collect()}
    assert counts["songplays"] == counts["time"] == star.fact_plays_checked(spark, small).count()


def test_checked_load_reports_then_fails(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-checked")
    bad = [Check("songs_present", "SELECT count(*) FROM {ns}.songs", 0),
           Check("songs_null_song_id", "SELECT count(*) FROM {ns}.songs WHERE song_id IS NULL", 0)]
    with pytest.raises(QualityCheckError):
        jobs.run_checked(spark, rec, log, ns, loc, checks=bad)
    report = {r.check_name: r.passed for r in spark.table(f"{ns}.quality_report").collect()}
    assert report == {"songs_present": False, "songs_null_song_id": True}


def test_second_load_adds_unseen_dimension_keys_only(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-append")
    some = rec.where(F.xxhash64("song_id") % 2 == 0)
    jobs.run_checked(spark, some.withColumn("title", F.lit("old")), log, ns, loc, append_dimensions=True)
    before = {r.song_id for r in spark.table(f"{ns}.songs").collect()}
    jobs.run_checked(spark, rec, log, ns, loc, create=False, append_dimensions=True)
    songs = spark.table(f"{ns}.songs").collect()
    assert len(songs) == len({r.song_id for r in songs}) == rec.select("song_id").distinct().count()
    assert {r.song_id for r in songs if r.title == "old"} == before
    users = spark.table(f"{ns}.users")
    assert users.count() == users.select("user_id").distinct().count()


def test_staging_keeps_rows_that_do_not_fit_apart(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-stage")
    long = rec.limit(1).withColumn("title", F.repeat(F.lit("x"), 300))
    jobs.run_warehouse(spark, rec.unionByName(long), log, ns, loc)
    assert spark.table(f"{ns}.staging_songs").count() == rec.count()
    assert [r.reason for r in spark.table(f"{ns}.staging_songs_quarantine").collect()] == ["text over limit: title"]
    assert spark.table(f"{ns}.staging_events_quarantine").count() == 0


def test_first_record_of_each_file(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small).limit(10)
    two = rec.unionByName(rec.withColumn("record_no", F.col("record_no") + 1000)
                          .withColumn("song_id", F.concat(F.lit("second-"), "song_id")))
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-first")
    jobs.run_upsert(spark, two, log, ns, loc, first_per_file=True)
    assert spark.table(f"{ns}.songs").where("song_id like 'second-%'").count() == 0


def test_lake_load_round_trips_and_refuses_overwrite(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    out = fresh_path(spark, "test-lake")
    counts = {r.table_name: r.row_count for r in jobs.run_lake(spark, rec, log, out).collect()}
    fact = star.fact_plays_lake(spark, small)
    back = jobs.read_lake_table(spark, out, "songplays", fact.schema)
    assert _rows(back) == _rows(fact)
    assert counts["songplays"] == fact.count()
    assert any(d.startswith("year=") for d in os.listdir(os.path.join(out, "songs")))
    with pytest.raises(Exception):
        jobs.run_lake(spark, rec, log, out)


def test_lake_load_starts_no_processes_for_song_folders(spark, small):
    # Made-up catalog: each song has an artist of its own, and so a folder.
    rec = tables.song_records(spark, small).limit(1).crossJoin(spark.range(1000)).withColumns(
        {c: F.concat(F.lit(c), F.col("id").cast("string")) for c in ("song_id", "artist_id", "file_path")}).drop("id")
    log, out = tables.activity_log(spark, small).limit(0), fresh_path(spark, "test-folders")

    def pages_of_ended_processes():  # memory pages that processes started by Spark have touched
        with open(f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/stat") as f:
            return int(f.read().rsplit(")", 1)[1].split()[8])

    before = pages_of_ended_processes()
    counts = {r.table_name: r.row_count for r in jobs.run_lake(spark, rec, log, out).collect()}
    assert counts["songs"] == counts["artists"] == 1000
    assert pages_of_ended_processes() - before < 1000 * 50


def test_keyed_load_rerun_keeps_counts_and_extract_round_trips(spark, small):
    lines = tables.csv_event_lines(spark, small)
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-keyed")
    first = {r.table_name: r.row_count for r in jobs.run_keyed(spark, lines, ns, loc).collect()}
    second = {r.table_name: r.row_count for r in jobs.run_keyed(spark, lines, ns, loc, create=False).collect()}
    assert first == second
    assert _rows(spark.table(f"{ns}.plays_by_session")) == _rows(lookups.plays_by_session(spark, small))
    extract = lookups.play_extract(spark, small)
    assert first["event_extract"] == extract.count()
    plan = spark.table(f"{ns}.plays_by_session").where("session_id = 5")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_id), EqualTo(session_id,5)]" in plan


def test_describe_star_marks_keys(spark, small):
    rec, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    ns, loc = f"t_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-describe")
    jobs.run_upsert(spark, rec, log, ns, loc)
    rows = jobs.describe_star(spark, ns).collect()
    keys = {(r.table_name, r.column_name) for r in rows if r.is_key}
    assert keys == {("songs", "song_id"), ("artists", "artist_id"), ("users", "user_id"),
                    ("time", "start_time"), ("songplays", "songplay_id")}
