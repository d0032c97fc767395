"""A ten-row catalog and log that tell the load styles apart, plus scalar time and key cases.

All rows are made up for the test.
"""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.keys import hash_id
from playmart.functions.time import (calendar_parts, epoch_datetime_text, epoch_seconds_text,
                                     epoch_to_second, epoch_to_timestamp, weekday, whole_decimal)
from playmart.plans import lookups, star
from playmart.plans.staging import stage_events, stage_songs

CATALOG = [  # seq, song_id, title, artist_id, artist_name, duration, year, artist_location
    (1, "SO1", "Alpha", "AR1", "Ann", 100.2, 2001, "Oslo"),
    (2, "SO2", "Alpha", "AR1", "Ann", 100.2, 2002, "Bergen"),
    (3, "SO3", "Alpha", "AR2", "Bo", 200.0, 0, ""),
    (4, "SO4", "Beta", "AR2", "Bo", 150.4, 0, ""),
    (5, "SO4", "Beta", "AR2", "Bo", 150.4, 0, ""),
]
LOG = [  # seq, userId, level, page, song, artist, length, sessionId, itemInSession, ts
    (1, "1", "free", "NextSong", "Alpha", "Ann", 100.2, 10, 0, 1546214400100),
    (2, "1", "paid", "NextSong", "Beta", "Bo", 150.1, 10, 1, 1546214400900),
    (3, "2", "paid", "NextSong", "Gamma", "Cy", 90.0, 20, 0, 1541289600000),
    (4, "", "free", "Home", None, None, None, 30, 0, 1541289601000),
    (5, "2", "free", "NextSong", "Alpha", "Bo", 200.0, 20, 0, 1546214400100),
]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(1, aid, None, None, loc, name, sid, title, dur, year, f"song_data/{seq:03d}.json", 0)
            for seq, sid, title, aid, name, dur, year, loc in CATALOG]
    return spark.createDataFrame(rows, schemas.SONG_RECORDS)


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for seq, uid, level, page, song, artist, length, sid, item, ts in LOG:
        anon = uid == ""
        rows.append((artist, "Logged Out" if anon else "Logged In", None if anon else "First",
                     None if anon else "F", item, None if anon else "Last", length, level,
                     None if anon else "City, ST", "PUT" if page == "NextSong" else "GET", page,
                     None if anon else 1.5e12, sid, song, 200, ts, '"Agent"', uid,
                     f"log_data/2018/11/2018-11-{seq:02d}-events.json"))
    return spark.createDataFrame(rows, schemas.ACTIVITY_LOG)


def test_upsert_profile(catalog, log):
    fact = star.plays_upsert(log, catalog).orderBy("songplay_id").collect()
    by_ts = {(r.session_id, r.start_time): r.song_id for r in fact}
    assert len(fact) == 4 and [r.songplay_id for r in fact] == [1, 2, 3, 4]
    assert sorted(by_ts.values(), key=str) == sorted(["SO1", None, None, "SO3"], key=str)
    users = {r.user_id: r.level for r in star.users_latest_level(log).collect()}
    assert users == {1: "paid", 2: "free"}
    assert star.songs_first(catalog).count() == 4
    artists = {r.artist_id: r.location for r in star.artists_first(catalog).collect()}
    assert artists == {"AR1": "Oslo", "AR2": ""}
    assert star.time_millis(log).count() == 3


def test_warehouse_profile(catalog, log):
    ev, so = stage_events(log)[0], stage_songs(catalog)[0]
    fact = star.plays_warehouse(ev, so).collect()
    assert len(fact) == 5
    assert sorted(r.songplay_id for r in fact) == [0, 1, 2, 3, 4]
    assert sum(1 for r in fact if r.song_id == "SO4") == 1
    assert star.users_distinct(ev).count() == 4
    assert star.songs_distinct(so).count() == 4
    assert star.artists_distinct(so).count() == 3
    assert star.time_seconds(ev).count() == 2


def test_checked_profile(catalog, log):
    ev, so = stage_events(log, 256)[0], stage_songs(catalog, 256)[0]
    fact = star.plays_checked(ev, so)
    assert fact.count() == 6
    assert fact.select("songplay_id").distinct().count() == 3
    assert star.time_from_fact(fact).count() == 6


def test_lake_profile(catalog, log):
    fact = star.plays_lake(log, catalog).collect()
    assert len(fact) == 2
    assert {r.song_id for r in fact} == {"SO1", "SO4"}
    assert star.users_lake(log).count() == 2
    assert star.time_millis(log, None).count() == 3
    assert log.select("userId").where("userId <> ''").distinct().count() == 2


def test_keyed_profile(spark, log):
    out = io.StringIO()
    w = csv.writer(out, lineterminator="")
    lines = [(0, ",".join(schemas.CSV_HEADER))]
    for i, r in enumerate(log.orderBy("ts").collect(), start=1):
        out.seek(0)
        out.truncate()
        w.writerow(["" if r[c] is None else r[c] for c in schemas.CSV_HEADER])
        lines.append((i, out.getvalue()))
    lines_df = spark.createDataFrame([("event_data/2018-11-01-events.csv", n, t) for n, t in lines],
                                     schemas.RAW_LINES)
    extract = lookups.extract_plays(lines_df)
    assert lookups.session_table(extract).count() == 3
    assert lookups.user_session_table(extract).count() == 3
    assert lookups.song_table(extract).count() == 4
    hit = lookups.song_at(lookups.session_table(extract), 20, 0).collect()
    assert [r.song_title for r in hit] == ["Alpha"]


def test_scalar_cases(spark):
    df = spark.createDataFrame([(1541106106796, 139)], "ms long, sid long")
    r = df.select(epoch_to_timestamp("ms").alias("a"), epoch_to_second("ms").alias("b"),
                  hash_id(F.col("sid"), epoch_to_second("ms")).alias("k"),
                  epoch_seconds_text("ms").alias("s"), epoch_datetime_text("ms").alias("t")).first()
    assert r.a == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert r.b == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert r.k == "e30eb65b5ce5534fed9764a7996916ec"
    assert r.s == "1541106106" and r.t == "2018-11-01 21:01:46.796000"
    days = spark.createDataFrame([("2018-11-04",), ("2018-12-31",), ("2021-01-01",)], "d string") \
        .select(F.to_timestamp_ntz("d").alias("t"))
    out = days.select(*[v.alias(k) for k, v in calendar_parts(F.col("t")).items()],
                      weekday(F.col("t"), "name").alias("name"), weekday(F.col("t"), "monday0").alias("m0"),
                      weekday(F.col("t"), "sunday0").alias("s0")).collect()
    assert (out[0].week, out[0].name, out[0].m0, out[0].s0) == (44, "Sunday", 6, 0)
    assert (out[1].week, out[1].year) == (1, 2018)
    assert (out[2].week, out[2].year) == (53, 2021)
    rounded = spark.createDataFrame([(152.5,), (-100.5,)], "x double").select(whole_decimal("x")).collect()
    assert [int(r[0]) for r in rounded] == [153, -101]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_does_not_depend_on_session_zone(spark, log, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = sorted(tuple(r) for r in star.time_millis(log).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0][0] == dt.datetime(2018, 11, 4, 0, 0)
    assert rows[0][6] == "Sunday"
