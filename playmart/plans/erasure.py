"""Taking data back out of loaded tables: erasing users, and withdrawing log files.

Only tables that hold affected rows are written anew. A table then points at a folder
without them; the folder it had before is not deleted, since other readers may still use
it. ``replaced_folders`` lists those folders, for whoever runs the storage to remove.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import epoch_to_timestamp
from playmart.operators.matching import exact_keys_from_dims
from playmart.operators.relational import filter_plays
from playmart.operators.sinks import write_csv_quoted, write_keyed_table
from playmart.operators.tables import append_table, create_table, point_table, replace_table, table_location
from playmart.plans import lookups, star
from playmart.plans.jobs import KEYED, STAR_KEYS, run_keyed, run_upsert
from playmart.session import fresh_path
from playmart.sources import tables

REPLACED = [("table_name", "string"), ("folder", "string")]
REPORT = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"


def replaced_folders(spark: SparkSession, namespace: str) -> DataFrame:
    """Folders that tables of the namespace no longer use, but which still hold rows taken out of them."""
    name = f"{namespace}.replaced_folders"
    return spark.table(name) if spark.catalog.tableExists(name) else spark.createDataFrame([], "table_name string, folder string")


def _note_replaced(spark: SparkSession, table: str, folder: str, location: str) -> None:
    namespace, name = table.split(".")
    notes = f"{namespace}.replaced_folders"
    if not spark.catalog.tableExists(notes):
        create_table(spark, notes, REPLACED, location)
    append_table(spark.createDataFrame([(name, folder)], "table_name string, folder string"), notes)


def _rewrite(spark: SparkSession, rows: DataFrame, table: str, location: str) -> None:
    """Give a table new contents in the layout it had."""
    name, folder = table.split(".")[1], table_location(spark, table)
    path = os.path.join(location, name, uuid.uuid4().hex[:12])
    if name == "event_extract":
        write_csv_quoted(rows, os.path.join(path, "kept"))
        point_table(spark, table, path)
    elif name in KEYED:
        _, partition_key, clustering = KEYED[name]
        write_keyed_table(rows, f"{table}__next", path, partition_key, clustering)
        spark.sql(f"DROP TABLE {table}")
        spark.sql(f"ALTER TABLE {table}__next RENAME TO {table}")
    else:
        replace_table(spark, rows, table, location)
    _note_replaced(spark, table, folder, location)


def _erase_from_batches(spark: SparkSession, star_namespace: str, theirs: Column, location: str) -> None:
    """Erase plays from the numbered batches that a merge load keeps for being applied again."""
    loads = spark.table(f"{star_namespace}.songplay_loads")
    paths = [r["path"] for r in loads.collect()]  # one for each load
    if not paths:
        return
    held = [r[0] for r in spark.read.parquet(*paths).where(theirs).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)).distinct().collect()]
    moved = {p: os.path.join(location, "_batches", uuid.uuid4().hex[:12]) for p in paths if os.path.basename(p) in held}
    for old, new in moved.items():
        spark.read.parquet(old).where(~theirs).write.parquet(new)
        _note_replaced(spark, f"{star_namespace}.songplay_loads", old, location)
    if moved:
        names = spark.createDataFrame(list(moved.items()), "path string, moved string")
        replace_table(spark, loads.join(F.broadcast(names), "path", "left").withColumn(
            "path", F.coalesce("moved", "path")).drop("moved"), f"{star_namespace}.songplay_loads", location)


def erase_users(spark: SparkSession, users: Collection[int], star_namespace: str, keyed_namespace: str,
                location: str) -> DataFrame:
    """Remove all rows of the listed users from the star schema and the lookup tables.

    A row belongs to the user whose id it holds. Plays by session hold none: they belong to
    the user of the extracted play they were taken from, so they are erased before the
    extract. Rows without a user stay. Returns one row per table: table_name, rows_before,
    rows_removed and rows_after; erasing the same users again removes nothing.
    """
    theirs = F.coalesce(F.col("user_id").isin(list(users)), F.lit(False))
    extract = spark.table(f"{keyed_namespace}.event_extract")
    position = ["session_id", "item_in_session"]
    owners = lookups.keyed_rows(extract.where("session_id is not null and item_in_session is not null"), position,
                                ["user_id"], lookups.LINE_ORDER)
    report = []
    for namespace, name in [(keyed_namespace, "plays_by_session"), (keyed_namespace, "plays_by_user_session"),
                            (keyed_namespace, "listeners_by_song"), (keyed_namespace, "event_extract"),
                            (star_namespace, "users"), (star_namespace, "user_levels"), (star_namespace, "songplays")]:
        table = f"{namespace}.{name}"
        rows = spark.table(table)
        if name == "plays_by_session":
            gone = owners.where(theirs).select(*position)
            removed, kept = rows.join(gone, position, "left_semi"), rows.join(gone, position, "left_anti")
        else:
            removed, kept = rows.where(theirs), rows.where(~theirs)
        before, n = rows.count(), removed.count()
        if n:
            _rewrite(spark, kept.select(*rows.columns), table, location)
        if name != "user_levels":  # kept for merging levels, of no interest to those who ask
            report.append((name, before, n, before - n))
    _erase_from_batches(spark, star_namespace, theirs, location)
    return spark.createDataFrame(report, REPORT)


def erase_user_data(spark: SparkSession, root: str, users: Sequence[int] = (1,)) -> DataFrame:
    """Load star schema and lookup tables, then erase the given users from both."""
    location, mark = fresh_path(spark, "erasure"), uuid.uuid4().hex[:10]
    run_upsert(spark, tables.song_records(spark, root), tables.activity_log(spark, root), f"star_{mark}", location)
    run_keyed(spark, tables.csv_event_lines(spark, root), f"keyed_{mark}", os.path.join(location, "keyed"))
    return erase_users(spark, users, f"star_{mark}", f"keyed_{mark}", location)


# ---------------------------------------------------------------- log files delivered by mistake

def _remaining_plays(plays: DataFrame, rest: DataFrame, gone: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored plays without those that only the rows in ``gone`` brought.

    As many of each play stay as ``rest`` holds, so withdrawing twice changes nothing. Only
    plays from the first to the last withdrawn time, or without a time, are compared.
    """
    first, last = (epoch_to_timestamp(F.lit(ms).cast("bigint")) for ms in filter_plays(gone).agg(F.min("ts"), F.max("ts")).first())

    def near(t: Column) -> Column:
        return F.coalesce(t.between(first, last), t.isNull())

    content = [c for c in plays.columns if c != "songplay_id"]
    left = star.play_rows(rest.where(near(epoch_to_timestamp("ts"))), keys).groupBy(*content).agg(F.count(F.lit(1)).alias("_left"))
    # Counts and plays are brought together by one shuffle: a count stands before the plays that it is for.
    both = plays.where(near(F.col("start_time"))).unionByName(left, allowMissingColumns=True)
    same = Window.partitionBy(*content)
    placed = both.withColumn("_place", F.row_number().over(same.orderBy(F.col("_left").isNull(), "songplay_id"))).withColumn(
        "_stay", F.max("_left").over(same))
    kept = placed.where("_left is null and _place - 1 <= _stay").select(*plays.columns)
    return plays.where(~near(F.col("start_time"))).unionByName(kept)


def withdraw_files(spark: SparkSession, log: DataFrame, withdrawn: Column, namespace: str, location: str) -> DataFrame:
    """Undo what some log files brought into a merge-loaded star schema.

    ``log`` holds all rows that were loaded and ``withdrawn`` is true for those to take
    back. Afterwards users and time are as if those files had never arrived, and so is
    songplays, whose other rows keep their ids. Of plays that equal each other in all
    columns those with the highest ids go. Songs and artists stay. Returns one row per
    table: table_name, rows_before, rows_removed, rows_changed and rows_after.
    """
    gone = F.coalesce(withdrawn, F.lit(False))
    rest = log.where(~gone)
    keys = exact_keys_from_dims(spark.table(f"{namespace}.songs"), spark.table(f"{namespace}.artists"))
    kept = _remaining_plays(spark.table(f"{namespace}.songplays"), rest, log.where(gone), keys)
    new = {"users": star.users_latest_level(rest),
           "time": star.time_millis(rest, "name").where(F.col("start_time").isNotNull()), "songplays": kept}
    report = []
    for name, rows in new.items():
        table, key = f"{namespace}.{name}", STAR_KEYS[name]
        path = os.path.join(location, "withdrawal", f"{name}-{uuid.uuid4().hex[:12]}")
        rows.select(*spark.table(table).columns).write.parquet(path)
        rows, stored = spark.read.parquet(path), spark.table(table)
        n, before = rows.count(), stored.count()
        values = F.struct(*[F.col(c) for c in stored.columns if c not in key])
        # Plays are kept as they are stored, so none can have changed.
        changed = 0 if name == "songplays" else stored.select(*key, values.alias("_old")).join(
            rows.select(*key, values.alias("_new")), key).where(~F.col("_old").eqNullSafe(F.col("_new"))).count()
        if n != before or changed:
            _rewrite(spark, rows, table, location)
        report.append((name, before, before - n, changed, n))
    replace_table(spark, star.users_with_latest_play(rest).select("user_id", "latest_play"), f"{namespace}.user_levels",
                  location)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, rows_after bigint")


def withdraw_log_files(spark: SparkSession, root: str, files: Sequence[str] | None = None) -> DataFrame:
    """Load the star schema, then take the given log files back; by default those of 20 to 29 December 2018."""
    location, namespace = fresh_path(spark, "withdrawal"), f"withdrawal_{uuid.uuid4().hex[:10]}"
    log = tables.activity_log(spark, root)
    run_upsert(spark, tables.song_records(spark, root), log, namespace, location)
    name = F.substring_index("file_path", "/", -1)
    return withdraw_files(spark, log, name.startswith("2018-12-2") if files is None else F.col("file_path").isin(list(files)),
                          namespace, location)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFERENCE_SQL_QUERIES = ["erase_user_data"]


def _erased(name: str, sql: str, user: str = "user_id") -> str:
    gone = f"CAST(count(*) FILTER (WHERE {user} = 1) AS BIGINT)"
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_before, {gone} AS rows_removed,
                      count(*) - {gone} AS rows_after FROM ({sql})"""


ERASE_USER_DATA_SQL = "\nUNION ALL\n".join([
    _erased("users", star.DIM_USERS_LATEST_LEVEL_SQL), _erased("songplays", star.FACT_PLAYS_UPSERT_SQL),
    _erased("event_extract", lookups.PLAY_EXTRACT_SQL), _erased("plays_by_user_session", lookups.PLAYS_BY_USER_SESSION_SQL),
    _erased("listeners_by_song", lookups.LISTENERS_BY_SONG_SQL),
    _erased("plays_by_session", f"""
      SELECT session_id, item_in_session, arg_max(coalesce(user_id, -1), (source_file, line_no)) AS user_id
      FROM ({lookups.PLAY_EXTRACT_SQL}) WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL GROUP BY ALL""")])
