"""Plays that wait for the catalog: stored at once, matched when their song is delivered.

``songplays`` keeps plays without a song apart from the others, in a partition of their
own together with what they are matched by. Deliveries therefore read and write waiting
plays only, and plays once matched are never touched again. Deliveries that are there
together are added together, so their number doesn't multiply that work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.matching import ARRIVAL, exact_keys_from_dims, match_first
from playmart.operators.merge import insert_ignore
from playmart.operators.tables import append_table, create_table, new_location, reset_namespace
from playmart.plans import star
from playmart.plans.jobs import STAR_COLUMNS
from playmart.plans.sql_common import EXACT_KEYS_CTE
from playmart.session import fresh_path
from playmart.sources import tables

PLAYED = [("song", "string"), ("artist", "string"), ("length", "double")]
WAITING = "waiting"
REPORT = "delivery string, songs_added bigint, plays_waiting bigint, plays_matched bigint, plays_left bigint"


def delivery_of(file_path: str) -> Column:
    """The delivery that a catalog file belongs to: its path up to the second slash."""
    return F.coalesce(F.regexp_extract(file_path, "^[^/]*/[^/]*/", 0), F.lit(""))


def store_plays(spark: SparkSession, log: DataFrame, namespace: str, location: str) -> None:
    """A star whose plays are all stored and numbered, while songs and artists are still empty."""
    reset_namespace(spark, namespace, os.path.join(location, "_catalog"))
    for name in ("songs", "artists"):
        create_table(spark, f"{namespace}.{name}", STAR_COLUMNS[name], location)
    columns = STAR_COLUMNS["songplays"] + PLAYED
    create_table(spark, f"{namespace}.songplays", [*columns, ("part", "string")], location, partition_by=["part"])
    keys = exact_keys_from_dims(spark.table(f"{namespace}.songs"), spark.table(f"{namespace}.artists"))
    path = new_location(location, "songplays")
    star.plays_upsert(log, keys=keys, keep=[c for c, _ in PLAYED]).write.parquet(path)
    _point_part(spark, f"{namespace}.songplays", WAITING, path)


def _point_part(spark: SparkSession, table: str, part: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (part='{part}') LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} PARTITION (part='{part}') SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def add_deliveries(spark: SparkSession, records: DataFrame, namespace: str, location: str,
                   delivery: Column | None = None) -> list[tuple[str, int, int, int, int]]:
    """Store the unseen songs and artists of all given deliveries and give waiting plays their ids.

    The deliveries count as arriving one after the other, in order of their names: a song is
    new in the first that holds it, and a play takes its ids from the first that brings a
    match. Since a play's match never changes, all of them together need only one pass over
    the waiting plays. Returns a row for each: its name, the songs added, the plays that
    waited, those matched and those left.

    A waiting play has no match among the songs stored before, so only the new ones are
    looked at. They are stored last: deliveries that stopped halfway can be added again, and
    those that are complete change nothing.
    """
    songs, artists, songplays = (f"{namespace}.{t}" for t in ("songs", "artists", "songplays"))
    records = records.withColumn("delivery", delivery_of("file_path") if delivery is None else delivery)
    order = ["delivery", *ARRIVAL]
    new_songs = insert_ignore(spark.table(songs).withColumn("delivery", F.lit("")), records, ["song_id"], order).checkpoint()
    named = records.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                           F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"), *order)
    new_artists = insert_ignore(spark.table(artists), named, ["artist_id"], order).checkpoint()
    # One row for each top folder of the catalog.
    names = [r["delivery"] for r in records.select("delivery").distinct().collect()]
    added = {r["delivery"]: r["count"] for r in new_songs.groupBy("delivery").count().collect()}
    waiting = spark.table(songplays).where(F.col("part") == WAITING)
    waited, matched = waiting.count(), {}
    if added and waited:
        stored = spark.table(songs).count()
        keys = exact_keys_from_dims(new_songs, spark.table(artists).unionByName(new_artists), first=["delivery"])
        path = new_location(location, "songplays")
        found = match_first(waiting.drop("song_id", "artist_id", "part"), keys)
        found.withColumn("matched", F.col("song_id").isNotNull()).write.partitionBy("matched").parquet(path)
        by_song = spark.read.parquet(path).where("matched = 'true'").groupBy("song_id").count()
        by_delivery = by_song.join(new_songs.select("song_id", "delivery"), "song_id").groupBy("delivery")
        matched = {r["delivery"]: r["plays"] for r in by_delivery.agg(F.sum("count").alias("plays")).collect()}
        if matched:
            # The count of stored songs names the part: it is the same if these deliveries have to be added again.
            _point_part(spark, songplays, f"after-{stored}-songs", os.path.join(path, "matched=true"))
            _point_part(spark, songplays, WAITING, os.path.join(path, "matched=false"))
    append_table(new_artists, artists)
    append_table(new_songs, songs)
    rows = []
    for name in sorted(names):
        rows.append((name, added.get(name, 0), waited, matched.get(name, 0), waited - matched.get(name, 0)))
        waited = rows[-1][-1]
    return rows


def add_delivery(spark: SparkSession, records: DataFrame, namespace: str, location: str) -> tuple[int, int, int]:
    """Add records as one delivery, whatever their files; returns the songs added, the plays that waited and those matched."""
    [(_, added, waited, matched, _)] = add_deliveries(spark, records, namespace, location, F.lit(""))
    return added, waited, matched


def rematch_late_catalog(spark: SparkSession, records: DataFrame, log: DataFrame, namespace: str,
                         location: str) -> DataFrame:
    """Store all plays, then add the deliveries of the catalog; one row per delivery tells what it matched."""
    store_plays(spark, log, namespace, location)
    return spark.createDataFrame(add_deliveries(spark, records, namespace, location), REPORT)


def late_catalog_rematch(spark: SparkSession, root: str) -> DataFrame:
    """How many plays get their song from each delivery of a catalog that arrives after them."""
    return rematch_late_catalog(spark, tables.song_records(spark, root), tables.activity_log(spark, root),
                                f"late_catalog_{uuid.uuid4().hex[:10]}", fresh_path(spark, "late-catalog"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["late_catalog_rematch"]

# A play is matched by the delivery that brings the first song with its title, artist and length.
LATE_CATALOG_REMATCH_SQL = f"""
WITH {EXACT_KEYS_CTE},
arrived AS (SELECT song_id, min(regexp_extract(file_path, '^[^/]*/[^/]*/')) AS delivery FROM song_records GROUP BY 1),
brought AS (
  SELECT s.title, a.name, s.duration, min(r.delivery) AS delivery
  FROM first_song s JOIN first_artist a USING (artist_id) JOIN arrived r USING (song_id) GROUP BY ALL),
plays AS (
  SELECT b.delivery FROM activity_log p
  LEFT JOIN brought b ON p.song = b.title AND p.artist = b.name AND p.length = b.duration WHERE p.page = 'NextSong'),
deliveries AS (SELECT DISTINCT regexp_extract(file_path, '^[^/]*/[^/]*/') AS delivery FROM song_records)
SELECT delivery, (SELECT count(*) FROM arrived r WHERE r.delivery = d.delivery) AS songs_added,
       (SELECT count(*) FROM plays p WHERE p.delivery IS NULL OR p.delivery >= d.delivery) AS plays_waiting,
       (SELECT count(*) FROM plays p WHERE p.delivery = d.delivery) AS plays_matched,
       (SELECT count(*) FROM plays p WHERE p.delivery IS NULL OR p.delivery > d.delivery) AS plays_left
FROM deliveries d"""
