"""Matching plays to catalog songs.

The catalog side is reduced to one row per match key before any exact lookup, so
a join can never multiply plays unless the rule asks for it (``match_all``).
Hot songs make the play side skewed; adaptive execution splits skewed join
partitions, and a small reduced catalog is broadcast by the runtime size check
(``spark.sql.autoBroadcastJoinThreshold``) instead of a fixed hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import whole_decimal
from playmart.operators.relational import dedup_by_key, filter_by_key

ARRIVAL = ["file_path", "record_no"]


def first_songs(records: DataFrame) -> DataFrame:
    """The first catalog row of each song_id, in arrival order."""
    return dedup_by_key(records, ["song_id"], ARRIVAL)


def first_artists(records: DataFrame) -> DataFrame:
    """The first catalog row of each artist_id, in arrival order."""
    return dedup_by_key(records, ["artist_id"], ARRIVAL)


def song_lookup(songs: DataFrame, artists: DataFrame, title: str, artist: str, duration: float) -> DataFrame:
    """Song and artist ids of songs with this title, artist name and duration."""
    j = songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "name"), "artist_id")
    return filter_by_key(j, title=title, name=artist, duration=duration).select("song_id", "artist_id")


def exact_song_keys(records: DataFrame) -> DataFrame:
    """One row per (title, name, duration): the smallest matching song_id and its artist.

    Songs are each song_id's first record; the artist name is the first name
    recorded for the song's artist_id.
    """
    songs = first_songs(records.select("song_id", "title", "artist_id", "duration", *ARRIVAL)) \
        .select("song_id", "title", "artist_id", "duration")
    names = first_artists(records.select("artist_id", F.col("artist_name").alias("name"), *ARRIVAL)) \
        .select("artist_id", "name")
    return (songs.join(names, "artist_id")
            .groupBy("title", "name", "duration")
            .agg(F.min("song_id").alias("song_id"), F.min_by("artist_id", "song_id").alias("artist_id")))


def exact_keys_from_dims(songs: DataFrame, artists: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Exact match keys from loaded songs and artists dimensions (one row per id each).

    Of several songs with one key, the smallest by the columns ``first``, then by song_id, is taken.
    """
    order = F.struct(*first, "song_id")
    return (songs.select("song_id", "title", "artist_id", "duration", *first)
            .join(artists.select("artist_id", "name"), "artist_id")
            .groupBy("title", "name", "duration")
            .agg(F.min_by("song_id", order).alias("song_id"), F.min_by("artist_id", order).alias("artist_id")))


def match_first(plays: DataFrame, keys: DataFrame, song="song", artist="artist", length="length") -> DataFrame:
    """Attach song_id and artist_id of the exact match, or nulls. Never changes the row count."""
    k = keys.select(F.col("title").alias("_t"), F.col("name").alias("_n"),
                    F.col("duration").alias("_d"), "song_id", "artist_id")
    cond = [plays[song] == k["_t"], plays[artist] == k["_n"], plays[length] == k["_d"]]
    return plays.join(k, cond, "left").drop("_t", "_n", "_d")


def rounded_catalog(records: DataFrame) -> DataFrame:
    """Catalog rows with whole-number durations, for rounded matching."""
    return records.select("song_id", "title", "artist_id", "artist_name",
                          whole_decimal("duration").alias("duration"))


def match_all(plays: DataFrame, catalog: DataFrame, song="song", artist="artist", length="length") -> DataFrame:
    """Left join on title, artist name and whole-number duration.

    ``length`` on the plays must already be a whole-number decimal, as must the
    catalog's duration. Every matching catalog row gives one output row; nulls
    never match.
    """
    k = catalog.select(F.col("title").alias("_t"), F.col("artist_name").alias("_n"),
                       F.col("duration").alias("_d"), "song_id", "artist_id")
    cond = [plays[song] == k["_t"], plays[artist] == k["_n"], plays[length] == k["_d"]]
    return plays.join(k, cond, "left").drop("_t", "_n", "_d")


def first_per_title(records: DataFrame) -> DataFrame:
    """One catalog row per title, the first in arrival order."""
    return dedup_by_key(records.select("title", "song_id", "artist_id", *ARRIVAL), ["title"], ARRIVAL) \
        .select("title", "song_id", "artist_id")


def match_title(plays: DataFrame, catalog: DataFrame, song="song") -> DataFrame:
    """Inner join on title alone; other artists' songs of the same title match too."""
    return plays.join(catalog, plays[song] == catalog["title"], "inner").drop("title")
