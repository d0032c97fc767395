"""Erasing users and withdrawing log files from loaded tables, and loads month by month."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import erasure, jobs, lookups
from playmart.session import fresh_path
from playmart.sources import tables
from tests.compare import data_root


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(map(str, t)))


def test_erased_users_leave_no_row_behind(spark, small):
    location, mark = fresh_path(spark, "test-erasure"), uuid.uuid4().hex[:8]
    star, keyed = f"star_{mark}", f"keyed_{mark}"
    lines = tables.csv_event_lines(spark, small)
    jobs.run_upsert(spark, tables.song_records(spark, small), tables.activity_log(spark, small), star, location)
    jobs.run_keyed(spark, lines, keyed, os.path.join(location, "keyed"))
    names = [f"{star}.{t}" for t in ("users", "songplays", "user_levels")] + [
        f"{keyed}.{t}" for t in ("event_extract", "plays_by_session", "plays_by_user_session", "listeners_by_song")]
    before = {t: _rows(spark.table(t)) for t in names}
    users = [1, 2, 999_999_999]
    report = {r.table_name: r for r in erasure.erase_users(spark, users, star, keyed, location).collect()}
    assert set(report) == {"users", "songplays", *(t.split(".")[1] for t in names[3:])}
    for table in names:
        left, columns = _rows(spark.table(table)), spark.table(table).columns
        if "user_id" in columns:
            at = columns.index("user_id")
            assert left == [r for r in before[table] if r[at] not in users], table
        name = table.split(".")[1]
        if name in report:
            r = report[name]
            assert (r.rows_before, r.rows_after) == (len(before[table]), len(left)) and r.rows_removed == len(before[table]) - len(left) > 0
    extract = lookups.extract_plays(lines)
    kept = extract.where(~F.coalesce(F.col("user_id").isin(users), F.lit(False)))
    assert _rows(spark.table(f"{keyed}.plays_by_session")) == _rows(lookups.session_rows(kept))
    for load in spark.table(f"{star}.songplay_loads").collect():
        assert spark.read.parquet(load.path).where(F.col("user_id").isin(users)).count() == 0
    assert erasure.replaced_folders(spark, star).count() == 4
    again = erasure.erase_users(spark, users, star, keyed, location)
    assert again.agg(F.sum("rows_removed")).first()[0] == 0 and erasure.replaced_folders(spark, star).count() == 4
    # A later load goes on in the same tables.
    jobs.run_keyed(spark, lines, keyed, os.path.join(location, "keyed"), create=False)
    assert _rows(spark.table(f"{keyed}.plays_by_session")) == before[f"{keyed}.plays_by_session"]


def test_withdrawn_files_are_as_if_never_loaded(spark, small):
    records, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    location, mark = fresh_path(spark, "test-withdrawal"), uuid.uuid4().hex[:8]
    # One file arrives a second time under another name: its plays stay once.
    name = log.where("page = 'NextSong' and userId != ''").agg(F.min("file_path")).first()[0]
    log = log.unionByName(log.where(F.col("file_path") == name).withColumn("file_path", F.lit("log_data/copy.json")))
    jobs.run_upsert(spark, records, log, f"full_{mark}", location)
    before = spark.table(f"full_{mark}.songplays").collect()
    users = {r.user_id: r for r in spark.table(f"full_{mark}.users").collect()}
    gone = F.col("file_path").contains("2018-12-") | (F.col("file_path") == name)
    report = {r.table_name: r for r in erasure.withdraw_files(spark, log, gone, f"full_{mark}", location).collect()}
    jobs.run_upsert(spark, records, log.where(~gone), f"part_{mark}", location)
    for table in ("users", "time", "user_levels", "songs", "artists"):
        assert _rows(spark.table(f"full_{mark}.{table}")) == _rows(spark.table(f"part_{mark}.{table}")), table
    plays = spark.table(f"full_{mark}.songplays").collect()
    assert set(plays) <= set(before)
    assert sorted(map(str, (r[1:] for r in plays))) == sorted(
        str(tuple(r)[1:]) for r in spark.table(f"part_{mark}.songplays").collect())
    assert report["songplays"].rows_removed == len(before) - len(plays) > 0
    rest = spark.table(f"full_{mark}.users").collect()
    assert tuple(report["users"])[1:] == (len(users), len(users) - len(rest), sum(r != users[r.user_id] for r in rest), len(rest))
    again = erasure.withdraw_files(spark, log, gone, f"full_{mark}", location)
    assert again.agg(F.sum("rows_removed") + F.sum("rows_changed")).first()[0] == 0


def test_withdrawal_compares_only_plays_near_withdrawn_ones(spark):
    """Made-up plays of days 1 to 3, of which day 2 is withdrawn. The log passed lacks day 3, which no one has to compare."""
    day = lambda d, n: spark.createDataFrame([(86_400_000 * d + k,) for k in range(n)], "ts bigint").select(
        *[F.col("ts") if f.name == "ts" else F.lit({"page": "NextSong", "userId": "7", "level": "free", "file_path": f"log/{d}.json",
                                                    "sessionId": 1, "itemInSession": d}.get(f.name)).cast(f.dataType).alias(f.name)
          for f in schemas.ACTIVITY_LOG])
    songs = spark.createDataFrame([], schemas.SONG_RECORDS)
    ns, location = f"near_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-withdrawal")
    log = day(1, 2).unionByName(day(2, 3)).unionByName(day(2, 1).withColumn("file_path", F.lit("log/again.json")))
    jobs.run_upsert(spark, songs, log.unionByName(day(3, 4)), ns, location)
    for removed in (3, 0):  # the first play of day 2 came twice, so one of the two stays
        report = erasure.withdraw_files(spark, log, F.col("file_path") == "log/2.json", ns, location).collect()
        assert [r.rows_removed for r in report if r.table_name == "songplays"] == [removed]
    assert spark.table(f"{ns}.songplays").count() == 2 + 1 + 4


def test_month_by_month_ends_as_all_at_once(spark, small):
    records, log = tables.song_records(spark, small), tables.activity_log(spark, small)
    got = {(r.load_month, r.table_name): r.row_count for r in jobs.monthly_star_backfill(spark, small).collect()}
    months = sorted({m for m, _ in got})
    assert len(months) > 1 and len(got) == 5 * len(months)
    one = log.withColumn("file_path", F.lit("log_data/2020/01/all.json"))
    whole = jobs.load_by_month(spark, records, one, f"m_{uuid.uuid4().hex[:8]}", fresh_path(spark, "test-monthly"))
    assert {r.table_name: r.row_count for r in whole.collect()} == {t: got[months[-1], t] for t in jobs.STAR_TABLES}
    assert got[months[0], "songplays"] < got[months[-1], "songplays"]
