"""File readers and writers: round trips through real files in a fresh folder."""

import json
import os

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import sinks
from playmart.plans import lookups
from playmart.session import fresh_path
from playmart.sources import files, tables


def test_json_tree_reads_every_json_file_at_any_depth(spark):
    root = fresh_path(spark, "songs")
    # Made-up song records for the test.
    recs = [{"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
             "artist_location": "", "artist_name": "Ann \"Q\"", "song_id": f"SO{i}", "title": f"T{i}",
             "duration": 100.5 + i, "year": 0} for i in range(4)]
    for i, r in enumerate(recs):
        d = os.path.join(root, "A", "B", str(i % 2))
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, f"TR{i}.json"), "w") as f:
            f.write(json.dumps(r))
    with open(os.path.join(root, "A", "notes.txt"), "w") as f:
        f.write("not json")
    got = files.read_song_files(spark, root)
    assert sorted(r.song_id for r in got.collect()) == [f"SO{i}" for i in range(4)]
    assert got.where(F.col("record_no") != 0).count() == 0
    glob = files.scan_json_glob(spark, os.path.join(root, "*", "*", "*", "*.json"), schemas.SONG_RECORD)
    assert glob.count() == 4


def test_json_paths_and_csv_dir(spark):
    root = fresh_path(spark, "logs")
    os.makedirs(root)
    with open(os.path.join(root, "2018-11-01-events.json"), "w") as f:
        f.write(json.dumps({"artist": "Bo", "sessionId": "12", "userId": "", "extra": 1}) + "\n")
        f.write(json.dumps({"artist": None, "sessionId": 13, "userId": "7"}) + "\n")
    cols = [("artist", "string"), ("session_id", "bigint"), ("user_id", "string")]
    got = files.stage_json_paths(spark, root, ["$['artist']", "$['sessionId']", "$.userId"], cols)
    assert sorted(((r.artist, r.session_id, r.user_id) for r in got.collect()), key=str) == \
        sorted([("Bo", 12, ""), (None, 13, "7")], key=str)
    csv_root = fresh_path(spark, "csv")
    os.makedirs(csv_root)
    with open(os.path.join(csv_root, "2018-11-01-events.csv"), "w", newline="") as f:
        f.write(",".join(schemas.CSV_HEADER) + "\r\n")
        f.write('"A, ""B""",Logged In,F,M,0,L,1.5,free,"X, Y",PUT,NextSong,1.54E+12,5, song ,200,1.54104E+12,3\r\n')
    rows = files.scan_csv_dir(spark, csv_root).collect()
    assert rows[0].artist == 'A, "B"' and rows[0].song == " song " and rows[0].location == "X, Y"


def test_quoted_extract_round_trip_keeps_text(spark):
    extract = lookups.play_extract(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    path = fresh_path(spark, "extract")
    sinks.write_csv_quoted(extract, path)
    back = sinks.read_csv_quoted(spark, path, extract.schema)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(back.collect(), key=key) == sorted(extract.collect(), key=key)
    line = open(os.path.join(path, [p for p in os.listdir(path) if p.endswith(".csv")][0])).readline()
    assert line.startswith('"artist"')


def test_manifest_of_scan(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    m = files.file_manifest_of(tables.activity_log(spark, root))
    assert m.agg(F.sum("rows")).first()[0] == tables.activity_log(spark, root).count()


def test_order_and_distinct(spark):
    from playmart.operators import relational
    df = spark.createDataFrame([(2, None), (1, "a"), (2, None)], "k int, v string")
    assert [tuple(r) for r in relational.order_rows(relational.distinct_rows(df, ["k", "v"]), ["k"]).collect()] \
        == [(1, "a"), (2, None)]
