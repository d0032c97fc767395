"""Plays matched by a catalog that arrives after them. Songs and plays are made up for the tests."""

import os

from playmart import schemas
from playmart.plans import late_catalog
from playmart.session import fresh_path


def _songs(spark, rows):
    """Rows of (file_path, song_id, title, artist_id, artist_name, duration)."""
    names = ["file_path", "song_id", "title", "artist_id", "artist_name", "duration"]
    schema = ("file_path string, song_id string, title string, artist_id string, artist_name string, duration double, "
              "record_no int, year int, artist_location string, artist_latitude double, artist_longitude double")
    return spark.createDataFrame([(*r, 0, 2000, None, None, None) for r in rows], schema).select(
        *names, "record_no", "year", "artist_location", "artist_latitude", "artist_longitude")


def _plays(spark, rows):
    """Rows of (ts, song, artist, length)."""
    played = [dict(ts=t, song=s, artist=a, length=n, page="NextSong", sessionId=1, itemInSession=t, userId="7", level="free",
                   file_path="log/a.json") for t, s, a, n in rows]
    return spark.createDataFrame([tuple(e.get(f.name) for f in schemas.ACTIVITY_LOG) for e in played], schemas.ACTIVITY_LOG)


def test_each_delivery_matches_waiting_plays(spark):
    ns, location = "test_late_catalog", fresh_path(spark, "test-late-catalog")
    records = _songs(spark, [
        ("song/B/x.json", "S0", "One", "A1", "Ann", 10.0),   # a smaller id, but later: the stored match stays
        ("song/A/x.json", "S1", "One", "A1", "Ann", 10.0),
        ("song/B/y.json", "S2", "Two", "A1", "Anna", 20.0),  # the artist keeps the name stored first
        ("song/C/x.json", "S1", "New title", "A1", "Ann", 10.0)])
    log = _plays(spark, [(1, "One", "Ann", 10.0), (2, "Two", "Ann", 20.0), (3, "Two", "Anna", 20.0), (4, None, None, None),
                         (5, "One", "Ann", 10.0)])
    report = late_catalog.rematch_late_catalog(spark, records, log, ns, location).collect()
    assert [tuple(r) for r in report] == [("song/A/", 1, 5, 2, 3), ("song/B/", 2, 3, 1, 2), ("song/C/", 0, 2, 0, 2)]

    def stored():
        return [tuple(r) for r in spark.table(f"{ns}.songplays").select("songplay_id", "song_id", "artist_id").orderBy(
            "songplay_id").collect()]

    expected = [(1, "S1", "A1"), (2, "S2", "A1"), (3, None, None), (4, None, None), (5, "S1", "A1")]
    assert stored() == expected
    matched = {f for f in spark.table(f"{ns}.songplays").where("song_id is not null").inputFiles()}
    for name in "AB":
        again = records.where(f"file_path like 'song/{name}/%'")
        assert late_catalog.add_delivery(spark, again, ns, location) == (0, 2, 0)
    more = _songs(spark, [("song/A/z.json", "S3", "Two", "A3", "Anna", 20.0)])
    assert late_catalog.add_delivery(spark, more, ns, location) == (1, 2, 1)
    assert stored() == [*expected[:2], (3, "S3", "A3"), *expected[3:]]
    assert all(os.path.exists(f.removeprefix("file:")) for f in matched)


def test_waiting_plays_are_written_once_for_all_deliveries(spark):
    """Many deliveries at once write as little as one, and match as they do one after the other."""
    records = _songs(spark, [(f"song/{d}/x.json", f"S{9 - i}{n}", f"T{n}", "A", "Ann", 1.0)
                             for i, d in enumerate("ABCDEF") for n in range(i, i + 3)])
    log = _plays(spark, [(t, f"T{t % 10}", "Ann", 1.0) for t in range(40)])
    at_once, in_turn = (fresh_path(spark, f"test-late-{n}") for n in ("at-once", "in-turn"))
    report = [tuple(r) for r in late_catalog.rematch_late_catalog(spark, records, log, "test_late_at_once", at_once).collect()]
    late_catalog.store_plays(spark, log, "test_late_in_turn", in_turn)
    for name, added, waited, matched, left in report:
        one = records.where(f"file_path like '{name}%'")
        assert late_catalog.add_delivery(spark, one, "test_late_in_turn", in_turn) == (added, waited, matched)
        assert left == waited - matched
    assert len(report) == 6 and report[-1][-1] == 8
    stored = [spark.table(f"test_late_{n}.songplays").select("songplay_id", "song_id", "artist_id").orderBy("songplay_id")
              .collect() for n in ("at_once", "in_turn")]
    assert stored[0] == stored[1]
    # The empty table, all plays without ids, and the plays after the deliveries.
    assert len(os.listdir(os.path.join(at_once, "songplays").removeprefix("file:"))) <= 3


def test_no_plays_and_no_catalog(spark):
    location = fresh_path(spark, "test-late-catalog")
    songs, plays = _songs(spark, [("song/A/x.json", "S1", "One", "A1", "Ann", 10.0)]), _plays(spark, [(1, "One", "Ann", 10.0)])
    run = lambda s, p: [tuple(r) for r in late_catalog.rematch_late_catalog(spark, s, p, "test_late_empty", location).collect()]
    assert run(songs, plays.limit(0)) == [("song/A/", 1, 0, 0, 0)]
    assert run(songs.limit(0), plays) == []
    assert run(songs, plays) == [("song/A/", 1, 1, 1, 0)]
