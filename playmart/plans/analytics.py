"""Listening analytics over the cleaned event log and the exact catalog match.

Each report is a grouped aggregate with partial aggregation before its shuffle,
so heavy users and hit songs are combined on every executor before the exchange.
Per-user sequences use the bucketed ordered scan, so no user's events are
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import non_empty, strip_ws, user_id_int
from playmart.functions.time import (MS_PER_HOUR, epoch_to_timestamp, floor_div, utc_date, week_monday,
                                     weekday, whole_decimal)
from playmart.operators.matching import exact_song_keys, match_first
from playmart.operators.relational import filter_plays
from playmart.operators.scan import ordered_scan
from playmart.plans.events import (EVENT_ORDER, MATCH_COLUMNS, clean_event_log, clean_matched_plays,
                                   clean_plays)
from playmart.plans.sql_common import EXACT_KEYS_CTE, clean_cte, ms_ts
from playmart.plans.star import artists_first, songs_first
from playmart.sources import tables

MINUTE_MS = 60_000

# Columns of the cleaned log each report reads, besides position, ts and file_path.
USES = {
    'top_songs_daily': [],
    'top_artists_monthly': ['userId'],
    'song_play_counts': ['userId', 'level'],
    'plays_by_hour_weekday': ['level'],
    'daily_active_users': ['userId', 'level', 'page'],
    'error_rate_daily': ['status'],
    'upgrade_funnel_daily': ['page'],
    'plays_by_state': ['location', 'userId'],
    'concurrent_sessions_hourly': ['userId'],
    'session_summary': ['userId', 'page', 'song', 'artist', 'length', 'auth'],
    'session_length_histogram': ['page', 'auth'],
    'sessions_by_inactivity': ['userId', 'page'],
    'user_listening_summary': ['userId', 'page', 'song', 'artist', 'length', 'level'],
    'repeat_listens_daily': ['userId', 'song', 'artist'],
    'listening_streaks': ['userId'],
    'level_history': ['userId', 'level'],
    'user_name_changes': ['userId', 'firstName', 'lastName'],
    'cohort_retention_weekly': ['userId', 'registration'],
}


def _listener():
    """userId where non-empty, else null, for distinct listener counts."""
    return F.when(non_empty("userId"), F.col("userId"))


def _top_n(df: DataFrame, part: str, order, n: int = 10) -> DataFrame:
    """Rows ranked 1..n within each ``part`` (no gaps, no shared ranks)."""
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


# ---------------------------------------------------------------- catalog coverage

def catalog_match_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: plays, exact catalog matches, rounded-duration matches and unmatched plays."""
    records = tables.song_records(spark, root)
    plays = filter_plays(tables.activity_log(spark, root)).select(
        "song", "artist", "length", "ts")
    exact = match_first(plays, exact_song_keys(records))
    rounded_keys = records.select(
        F.col("title").alias("_t"), F.col("artist_name").alias("_n"),
        whole_decimal("duration").alias("_d")).distinct().withColumn("_rounded", F.lit(True))
    both = exact.join(rounded_keys, [exact["song"] == rounded_keys["_t"],
                                     exact["artist"] == rounded_keys["_n"],
                                     whole_decimal(exact["length"]) == rounded_keys["_d"]], "left")
    is_exact = F.col("song_id").isNotNull()
    is_rounded = F.col("_rounded").isNotNull()
    return (both.groupBy(utc_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(is_exact).alias("exact_matches"),
                 F.count_if(is_rounded).alias("rounded_matches"),
                 F.count_if(~is_exact & ~is_rounded).alias("unmatched")))


# ---------------------------------------------------------------- rankings

def top_songs_daily(spark: SparkSession, root: str, n: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """The n most played catalog songs of each UTC day."""
    plays = clean_matched_plays(spark, root, USES["top_songs_daily"], clean)
    counts = plays.groupBy(utc_date("ts").alias("date"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = _top_n(counts, "date", [F.col("plays").desc(), F.col("song_id").asc()], n)
    titles = songs_first(tables.song_records(spark, root)).select("song_id", "title")
    return top.join(titles, "song_id", "left").select("date", "rank", "song_id", "title", "plays")


def top_artists_monthly(spark: SparkSession, root: str, n: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """The n most played catalog artists of each month, with distinct listeners."""
    plays = clean_matched_plays(spark, root, USES["top_artists_monthly"], clean)
    month = F.substring(epoch_to_timestamp("ts").cast("string"), 1, 7)
    counts = plays.groupBy(month.alias("month"), "artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))
    top = _top_n(counts, "month", [F.col("plays").desc(), F.col("artist_id").asc()], n)
    names = artists_first(tables.song_records(spark, root)).select("artist_id", "name")
    return top.join(names, "artist_id", "left").select("month", "rank", "artist_id", "name",
                                                       "plays", "listeners")


def song_play_counts(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """All-time plays per catalog song, by level, with listeners and first and last play."""
    plays = clean_matched_plays(spark, root, USES["song_play_counts"], clean)
    return plays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_distinct(_listener()).alias("listeners"),
        epoch_to_timestamp(F.min("ts")).alias("first_play"),
        epoch_to_timestamp(F.max("ts")).alias("last_play"))


# ---------------------------------------------------------------- activity by time

def plays_by_hour_weekday(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Plays per ISO weekday and UTC hour, with the share from paid plays."""
    plays = clean_plays(spark, root, USES["plays_by_hour_weekday"], clean)
    st = epoch_to_timestamp("ts")
    return plays.groupBy(weekday(st, "iso").alias("weekday"), F.hour(st).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"))


def daily_active_users(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per UTC day: distinct users, by level, plays and distinct sessions."""
    ev = clean_event_log(spark, root, USES["daily_active_users"], clean)
    u = _listener()
    return ev.groupBy(utc_date("ts").alias("date")).agg(
        F.count_distinct(u).alias("users"),
        F.count_distinct(F.when(F.col("level") == "free", u)).alias("free_users"),
        F.count_distinct(F.when(F.col("level") == "paid", u)).alias("paid_users"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.count_distinct("sessionId").alias("sessions"))


def error_rate_daily(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per UTC day: events, 404 errors, 307 redirects and the error rate."""
    ev = clean_event_log(spark, root, USES["error_rate_daily"], clean)
    return (ev.groupBy(utc_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("status") == 404).alias("errors"),
                 F.count_if(F.col("status") == 307).alias("redirects"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


def upgrade_funnel_daily(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per UTC day: upgrade views and submissions, downgrades, and converted sessions.

    A session converts when a 'Submit Upgrade' follows an 'Upgrade' at a greater
    position; it counts on the day of the first such submission.
    """
    ev = clean_event_log(spark, root, USES["upgrade_funnel_daily"], clean)
    daily = ev.groupBy(utc_date("ts").alias("date")).agg(
        F.count_if(F.col("page") == "Upgrade").alias("upgrade_views"),
        F.count_if(F.col("page") == "Submit Upgrade").alias("upgrade_submits"),
        F.count_if(F.col("page") == "Submit Downgrade").alias("downgrade_submits"))
    first_view = (ev.where(F.col("page") == "Upgrade").groupBy("sessionId")
                  .agg(F.min("itemInSession").alias("_view_item")))
    submits = ev.where(F.col("page") == "Submit Upgrade").select("sessionId", "itemInSession", "ts")
    converted = (submits.join(first_view, "sessionId")
                 .where(F.col("itemInSession") > F.col("_view_item"))
                 .groupBy("sessionId")
                 .agg(F.min_by("ts", F.struct("itemInSession", "ts")).alias("_ts"))
                 .groupBy(utc_date("_ts").alias("date"))
                 .agg(F.count(F.lit(1)).alias("converted_sessions")))
    return (daily.join(converted, "date", "left")
            .select("date", "upgrade_views", "upgrade_submits", "downgrade_submits",
                    F.coalesce("converted_sessions", F.lit(0)).cast("bigint").alias("converted_sessions")))


def plays_by_state(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Plays and listeners per state code named after the last comma of the location."""
    plays = clean_plays(spark, root, USES["plays_by_state"], clean).where(F.col("location").contains(","))
    codes = F.array_distinct(F.split(strip_ws(F.substring_index("location", ",", -1)), "-"))
    return (plays.select(F.explode(codes).alias("state"), "userId")
            .groupBy("state").agg(F.count(F.lit(1)).alias("plays"),
                                  F.count_distinct(_listener()).alias("listeners")))


def concurrent_sessions_hourly(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Sessions and users active in each UTC hour a session's span overlaps."""
    ev = clean_event_log(spark, root, USES["concurrent_sessions_hourly"], clean)
    spans = ev.groupBy("sessionId").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    hours = spans.select("sessionId", F.explode(F.sequence(floor_div("_lo", MS_PER_HOUR),
                                                           floor_div("_hi", MS_PER_HOUR))).alias("_h"))
    users = ev.where(non_empty("userId")).select("sessionId", "userId").distinct()
    per_hour = hours.groupBy("_h").agg(F.count(F.lit(1)).alias("sessions"))
    hour_users = (hours.join(users, "sessionId").select("_h", "userId").distinct()
                  .groupBy("_h").agg(F.count(F.lit(1)).alias("users")))
    return (per_hour.join(hour_users, "_h", "left")
            .select(epoch_to_timestamp(F.col("_h") * F.lit(MS_PER_HOUR)).alias("hour_start"),
                    "sessions", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


# ---------------------------------------------------------------- sessions

def session_summary(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """One row per app session: owner, span, events, plays, distinct songs, seconds, logged-out events."""
    ev = clean_event_log(spark, root, USES["session_summary"], clean)
    play = F.col("page") == "NextSong"
    return ev.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(F.when(non_empty("userId"), user_id_int("userId"))).alias("user_id"),
        epoch_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_to_timestamp(F.max("ts")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.count_if(F.col("auth") == "Logged Out").alias("logged_out_events"))


def session_length_histogram(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Number of sessions per count of plays in the session, zero included."""
    ev = clean_event_log(spark, root, USES["session_length_histogram"], clean)
    per = ev.groupBy("sessionId").agg(
        F.count_if(F.col("page") == "NextSong").alias("plays_in_session"),
        F.max((F.col("auth") == "Logged In").cast("int")).alias("_in"))
    return per.groupBy("plays_in_session").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_in") == 1).alias("logged_in_sessions"))


def sessions_by_inactivity(spark: SparkSession, root: str, gap_ms: int = 1_800_000, clean: DataFrame | None = None) -> DataFrame:
    """Sessions recomputed per user from a 30-minute inactivity gap, against the app's sessions."""
    ev = clean_event_log(spark, root, USES["sessions_by_inactivity"], clean).where(non_empty("userId")).select(
        "userId", *EVENT_ORDER, "page")
    s = ordered_scan(ev, ["userId"], EVENT_ORDER, floor_div("ts", MINUTE_MS), lag=["ts"], ordinal="_ord")
    starts = s.withColumn("_start", F.when(F.col("prev_ts").isNull() | (F.col("_ord") == 1) |
                                           (F.col("ts") - F.col("prev_ts") > gap_ms), F.col("ts")))
    starts = starts.drop("prev_ts", "_ord")
    filled = ordered_scan(starts, ["userId"], EVENT_ORDER, floor_div("ts", MINUTE_MS),
                          running_max=["_start"])
    return filled.groupBy("userId", F.col("max__start").alias("_s")).agg(
        F.max("ts").alias("_e"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.count_distinct("sessionId").alias("given_sessions")).select(
        user_id_int("userId").alias("user_id"), epoch_to_timestamp("_s").alias("session_start"),
        epoch_to_timestamp("_e").alias("session_end"), "events", "plays", "given_sessions")


# ---------------------------------------------------------------- users

def user_listening_summary(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per user: plays, sessions, distinct songs, seconds, first and last play, current level."""
    ev = clean_event_log(spark, root, USES["user_listening_summary"], clean).where(non_empty("userId"))
    play = F.col("page") == "NextSong"
    latest = F.struct(*[-F.col(o) for o in EVENT_ORDER], F.col("level"))
    return ev.groupBy(user_id_int("userId").alias("user_id")).agg(
        F.count_if(play).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        epoch_to_timestamp(F.min(F.when(play, F.col("ts")))).alias("first_play"),
        epoch_to_timestamp(F.max(F.when(play, F.col("ts")))).alias("last_play"),
        F.min_by("level", latest).alias("current_level"))


def repeat_listens_daily(spark: SparkSession, root: str, min_plays: int = 3, clean: DataFrame | None = None) -> DataFrame:
    """(user, day, song, artist) groups with at least three plays."""
    plays = clean_plays(spark, root, USES["repeat_listens_daily"], clean).where(non_empty("userId"))
    return (plays.groupBy("userId", utc_date("ts").alias("date"), "song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"))
            .where(F.col("plays") >= min_plays)
            .select(user_id_int("userId").alias("user_id"), "date", "song", "artist", "plays"))


def listening_streaks(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per user: active days, the longest run of consecutive play days and its first day.

    The per-user window runs over distinct play dates, at most one row per day of
    the log's span, so no user's plays are gathered in one task.
    """
    days = (clean_plays(spark, root, USES["listening_streaks"], clean).where(non_empty("userId"))
            .select("userId", utc_date("ts").alias("d")).distinct())
    w = Window.partitionBy("userId").orderBy("d")
    runs = (days.withColumn("_g", F.date_sub("d", F.row_number().over(w).cast("int")))
            .groupBy("userId", "_g").agg(F.count(F.lit(1)).alias("_len"), F.min("d").alias("_start")))
    return runs.groupBy("userId").agg(
        F.sum("_len").cast("int").alias("active_days"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start")
    ).select(user_id_int("userId").alias("user_id"), "active_days", "longest_streak", "streak_start")


def level_history(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Subscription level runs per user as validity intervals."""
    ev = clean_event_log(spark, root, USES["level_history"], clean).where(non_empty("userId")).select("userId", *EVENT_ORDER, "level")
    s = ordered_scan(ev, ["userId"], EVENT_ORDER, floor_div("ts", MINUTE_MS),
                     lag=["level"], lead=["ts"], ordinal="_ord")
    flagged = s.withColumn("_run", F.when((F.col("_ord") == 1) | ~F.col("prev_level").eqNullSafe(F.col("level")),
                                          F.col("_ord"))).drop("prev_level")
    runs = ordered_scan(flagged, ["userId"], EVENT_ORDER, floor_div("ts", MINUTE_MS), running_max=["_run"])
    return runs.groupBy("userId", "max__run").agg(
        F.min_by("level", "_ord").alias("level"),
        F.min_by("ts", "_ord").alias("_from"),
        F.max_by("next_ts", "_ord").alias("_to"),
        F.count(F.lit(1)).alias("events")).select(
        user_id_int("userId").alias("user_id"), "level", epoch_to_timestamp("_from").alias("valid_from"),
        epoch_to_timestamp("_to").alias("valid_to"), "events")


def user_name_changes(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Users seen under more than one (first, last) name, with first and latest names."""
    ev = (clean_event_log(spark, root, USES["user_name_changes"], clean).where(non_empty("userId"))
          .where(F.col("firstName").isNotNull() & F.col("lastName").isNotNull()))
    # One row per name first, so that no task gets all events of a heavy user.
    place = F.struct(*[F.col(o) for o in EVENT_ORDER])
    names = ev.groupBy("userId", "firstName", "lastName").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    by_user = Window.partitionBy("userId").orderBy("first", "firstName", "lastName")
    pair = F.struct(F.col("firstName").alias("f"), F.col("lastName").alias("l"))
    latest = F.struct(*[-F.col(f"last.{o}") for o in EVENT_ORDER], "firstName", "lastName")
    per_user = names.withColumn("nth", F.row_number().over(by_user)).groupBy("userId").agg(
        F.count(F.lit(1)).alias("names"), F.min_by(pair, "nth").alias("_first"), F.min_by(pair, latest).alias("_last"),
        F.min(F.when(F.col("nth") > 1, F.col("first.ts"))).alias("_changed")).where(F.col("names") > 1)
    return per_user.select(
        user_id_int("userId").alias("user_id"), "names",
        F.col("_first.f").alias("first_first_name"), F.col("_first.l").alias("first_last_name"),
        F.col("_last.f").alias("last_first_name"), F.col("_last.l").alias("last_last_name"),
        epoch_to_timestamp("_changed").alias("changed_at"))


def cohort_retention_weekly(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Active users of each registration-week cohort in each activity week."""
    ev = clean_event_log(spark, root, USES["cohort_retention_weekly"], clean).where(non_empty("userId"))
    cohorts = (ev.groupBy("userId").agg(F.min("registration").alias("_reg"))
               .where(F.col("_reg").isNotNull())
               .select("userId", week_monday(utc_date(F.floor("_reg").cast("bigint"))).alias("cohort_week")))
    weeks = ev.select("userId", week_monday(utc_date("ts")).alias("activity_week")).distinct()
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "userId").groupBy("cohort_week", "activity_week")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "activity_week",
        (F.datediff("activity_week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "active_users", "cohort_size")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _clean_matched(columns) -> str:
    return f"""
WITH {clean_cte([*columns, *MATCH_COLUMNS])}, {EXACT_KEYS_CTE},
m AS (SELECT c.*, k.song_id, k.artist_id FROM clean c
      JOIN exact_keys k ON c.song = k.title AND c.artist = k.name AND c.length = k.duration
      WHERE c.page = 'NextSong')"""

CATALOG_MATCH_RATE_DAILY_SQL = f"""
WITH {EXACT_KEYS_CTE},
rk AS (SELECT DISTINCT title, artist_name, CAST(duration AS DECIMAL(18,0)) AS d FROM song_records),
p AS (SELECT l.*,
        EXISTS (SELECT 1 FROM exact_keys k WHERE l.song = k.title AND l.artist = k.name
                AND l.length = k.duration) AS ex,
        EXISTS (SELECT 1 FROM rk WHERE l.song = rk.title AND l.artist = rk.artist_name
                AND CAST(l.length AS DECIMAL(18,0)) = rk.d) AS ro
      FROM activity_log l WHERE page = 'NextSong')
SELECT CAST({ms_ts('ts')} AS DATE) AS date, count(*) AS plays, count(*) FILTER (WHERE ex) AS exact_matches,
       count(*) FILTER (WHERE ro) AS rounded_matches, count(*) FILTER (WHERE NOT ex AND NOT ro) AS unmatched
FROM p GROUP BY 1"""

TOP_SONGS_DAILY_SQL = f"""
{_clean_matched(USES["top_songs_daily"])},
c AS (SELECT CAST({ms_ts('ts')} AS DATE) AS date, song_id, count(*) AS plays FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY plays DESC, song_id) AS rank FROM c)
SELECT r.date, CAST(r.rank AS INTEGER) AS rank, r.song_id, s.title, r.plays
FROM r LEFT JOIN first_song s USING (song_id) WHERE r.rank <= 10"""

TOP_ARTISTS_MONTHLY_SQL = f"""
{_clean_matched(USES["top_artists_monthly"])},
c AS (SELECT strftime({ms_ts('ts')}, '%Y-%m') AS month, artist_id, count(*) AS plays,
             count(DISTINCT nullif(userId, '')) AS listeners FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id) AS rank FROM c)
SELECT r.month, CAST(r.rank AS INTEGER) AS rank, r.artist_id, a.name, r.plays, r.listeners
FROM r LEFT JOIN first_artist a USING (artist_id) WHERE r.rank <= 10"""

SONG_PLAY_COUNTS_SQL = f"""
{_clean_matched(USES["song_play_counts"])}
SELECT song_id, count(*) AS plays, count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, count(DISTINCT nullif(userId, '')) AS listeners,
       {ms_ts('min(ts)')} AS first_play, {ms_ts('max(ts)')} AS last_play
FROM m GROUP BY song_id"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
WITH {clean_cte(['level', 'page'])}
SELECT isodow({ms_ts('ts')}) AS weekday, hour({ms_ts('ts')}) AS hour, count(*) AS plays,
       avg(CASE WHEN level = 'paid' THEN 1.0 ELSE 0.0 END) AS paid_share
FROM clean WHERE page = 'NextSong' GROUP BY 1, 2"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {clean_cte(['userId', 'level', 'page'])}
SELECT CAST({ms_ts('ts')} AS DATE) AS date, count(DISTINCT nullif(userId, '')) AS users,
       count(DISTINCT CASE WHEN level = 'free' THEN nullif(userId, '') END) AS free_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN nullif(userId, '') END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT sessionId) AS sessions
FROM clean GROUP BY 1"""

ERROR_RATE_DAILY_SQL = f"""
WITH {clean_cte(['status'])}
SELECT CAST({ms_ts('ts')} AS DATE) AS date, count(*) AS events, count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 307) AS redirects,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM clean GROUP BY 1"""

UPGRADE_FUNNEL_DAILY_SQL = f"""
WITH {clean_cte(['page'])},
conv AS (
  SELECT s.sessionId, arg_min(s.ts, s.itemInSession) AS ts FROM clean s
  WHERE s.page = 'Submit Upgrade' AND EXISTS (
    SELECT 1 FROM clean u WHERE u.sessionId = s.sessionId AND u.page = 'Upgrade'
      AND u.itemInSession < s.itemInSession)
  GROUP BY s.sessionId),
cd AS (SELECT CAST({ms_ts('ts')} AS DATE) AS date, count(*) AS n FROM conv GROUP BY 1),
d AS (SELECT CAST({ms_ts('ts')} AS DATE) AS date,
        count(*) FILTER (WHERE page = 'Upgrade') AS upgrade_views,
        count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrade_submits,
        count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrade_submits
      FROM clean GROUP BY 1)
SELECT d.*, coalesce(cd.n, 0) AS converted_sessions FROM d LEFT JOIN cd USING (date)"""

PLAYS_BY_STATE_SQL = f"""
WITH {clean_cte(['location', 'userId', 'page'])},
p AS (SELECT userId, list_distinct(string_split(trim(split_part(location, ',', -1)), '-')) AS codes
      FROM clean WHERE page = 'NextSong' AND location LIKE '%,%'),
x AS (SELECT userId, unnest(codes) AS state FROM p)
SELECT state, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners FROM x GROUP BY state"""

SESSION_SUMMARY_SQL = f"""
WITH {clean_cte(['userId', 'page', 'song', 'artist', 'length', 'auth'])}
SELECT sessionId AS session_id, min(TRY_CAST(nullif(userId, '') AS INTEGER)) AS user_id,
       {ms_ts('min(ts)')} AS start_time, {ms_ts('max(ts)')} AS end_time, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN {{'s': song, 'a': artist}} END) AS distinct_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       count(*) FILTER (WHERE auth = 'Logged Out') AS logged_out_events
FROM clean GROUP BY sessionId"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {clean_cte(['page', 'auth'])},
s AS (SELECT sessionId, count(*) FILTER (WHERE page = 'NextSong') AS n,
             bool_or(auth = 'Logged In') AS li FROM clean GROUP BY sessionId)
SELECT n AS plays_in_session, count(*) AS sessions, count(*) FILTER (WHERE li) AS logged_in_sessions
FROM s GROUP BY n"""

USER_LISTENING_SUMMARY_SQL = f"""
WITH {clean_cte(['userId', 'page', 'song', 'artist', 'length', 'level'])}
SELECT TRY_CAST(userId AS INTEGER) AS user_id, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN {{'s': song, 'a': artist}} END) AS distinct_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       {ms_ts("min(ts) FILTER (WHERE page = 'NextSong')")} AS first_play,
       {ms_ts("max(ts) FILTER (WHERE page = 'NextSong')")} AS last_play,
       arg_min(level, (-ts, -sessionId, -itemInSession, level)) AS current_level
FROM clean WHERE userId <> '' GROUP BY userId"""

REPEAT_LISTENS_DAILY_SQL = f"""
WITH {clean_cte(['userId', 'song', 'artist', 'page'])}
SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST({ms_ts('ts')} AS DATE) AS date, song, artist,
       count(*) AS plays
FROM clean WHERE page = 'NextSong' AND userId <> ''
GROUP BY userId, 2, song, artist HAVING count(*) >= 3"""

LISTENING_STREAKS_SQL = f"""
WITH {clean_cte(['userId', 'page'])},
d AS (SELECT DISTINCT userId, CAST({ms_ts('ts')} AS DATE) AS d FROM clean
      WHERE page = 'NextSong' AND userId <> ''),
g AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp FROM d),
r AS (SELECT userId, grp, count(*) AS len, min(d) AS start FROM g GROUP BY userId, grp)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST(sum(len) AS INTEGER) AS active_days,
       CAST(max(len) AS INTEGER) AS longest_streak, arg_min(start, (-len, start)) AS streak_start
FROM r GROUP BY userId"""

SESSIONS_BY_INACTIVITY_SQL = f"""
WITH {clean_cte(['userId', 'page'])},
e AS (SELECT userId, ts, sessionId, itemInSession, page,
        lag(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev FROM clean
      WHERE userId <> ''),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession ROWS UNBOUNDED PRECEDING) AS k FROM e)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, {ms_ts('min(ts)')} AS session_start, {ms_ts('max(ts)')} AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS given_sessions
FROM f GROUP BY userId, k"""

LEVEL_HISTORY_SQL = f"""
WITH {clean_cte(['userId', 'level'])},
e AS (SELECT userId, ts, sessionId, itemInSession, level,
        row_number() OVER w AS o, lag(level) OVER w AS prev FROM clean WHERE userId <> ''
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
f AS (SELECT *, sum(CASE WHEN o = 1 OR prev IS DISTINCT FROM level THEN 1 ELSE 0 END)
        OVER (PARTITION BY userId ORDER BY o ROWS UNBOUNDED PRECEDING) AS run FROM e),
r AS (SELECT userId, run, arg_min(level, o) AS level, arg_min(ts, o) AS vf, count(*) AS events
      FROM f GROUP BY userId, run)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, level, {ms_ts('vf')} AS valid_from,
       {ms_ts('lead(vf) OVER (PARTITION BY userId ORDER BY run)')} AS valid_to, events FROM r"""

USER_NAME_CHANGES_SQL = f"""
WITH {clean_cte(['userId', 'firstName', 'lastName'])},
e AS (SELECT * FROM clean WHERE userId <> '' AND firstName IS NOT NULL AND lastName IS NOT NULL),
u AS (SELECT userId, count(DISTINCT (firstName, lastName)) AS names,
        arg_min((firstName, lastName), (ts, sessionId, itemInSession, firstName, lastName)) AS f,
        arg_max((firstName, lastName), (ts, sessionId, itemInSession)) AS l
      FROM e GROUP BY userId HAVING count(DISTINCT (firstName, lastName)) > 1)
SELECT TRY_CAST(u.userId AS INTEGER) AS user_id, u.names, u.f[1] AS first_first_name, u.f[2] AS first_last_name,
       u.l[1] AS last_first_name, u.l[2] AS last_last_name,
       {ms_ts('(SELECT min(ts) FROM e WHERE e.userId = u.userId AND (e.firstName <> u.f[1] OR e.lastName <> u.f[2]))')} AS changed_at
FROM u"""

COHORT_RETENTION_WEEKLY_SQL = f"""
WITH {clean_cte(['userId', 'registration'])},
e AS (SELECT * FROM clean WHERE userId <> ''),
c AS (SELECT userId, date_trunc('week', CAST({ms_ts('CAST(floor(min(registration)) AS BIGINT)')} AS DATE)) AS cw
      FROM e GROUP BY userId HAVING min(registration) IS NOT NULL),
a AS (SELECT DISTINCT userId, date_trunc('week', CAST({ms_ts('ts')} AS DATE)) AS aw FROM e),
s AS (SELECT cw, count(*) AS n FROM c GROUP BY cw)
SELECT CAST(c.cw AS DATE) AS cohort_week, CAST(a.aw AS DATE) AS activity_week,
       CAST(datediff('day', c.cw, a.aw) / 7 AS INTEGER) AS week_offset, count(*) AS active_users,
       any_value(s.n) AS cohort_size
FROM a JOIN c USING (userId) JOIN s ON s.cw = c.cw GROUP BY c.cw, a.aw"""

CONCURRENT_SESSIONS_HOURLY_SQL = f"""
WITH {clean_cte(['userId'])},
s AS (SELECT sessionId, min(ts) // 3600000 AS lo, max(ts) // 3600000 AS hi FROM clean GROUP BY sessionId),
h AS (SELECT sessionId, unnest(range(lo, hi + 1)) AS h FROM s),
u AS (SELECT DISTINCT sessionId, userId FROM clean WHERE userId <> '')
SELECT {ms_ts('h.h * 3600000')} AS hour_start, count(DISTINCT h.sessionId) AS sessions,
       count(DISTINCT u.userId) AS users
FROM h LEFT JOIN u USING (sessionId) GROUP BY h.h"""
