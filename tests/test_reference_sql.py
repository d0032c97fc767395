"""Each query against its reference SQL, at sf0.01."""

import pytest

from playmart.plans import (analytics, events,
                            star)
from tests.compare import assert_same

CASES = [
    (events.clean_event_log, events.CLEAN_EVENT_LOG_SQL, ()),
    (star.dim_songs_first, star.DIM_SONGS_FIRST_SQL, ()),
    (star.dim_artists_first, star.DIM_ARTISTS_FIRST_SQL, ()),
    (star.dim_songs_distinct, star.DIM_SONGS_DISTINCT_SQL, ()),
    (star.dim_artists_distinct, star.DIM_ARTISTS_DISTINCT_SQL, ()),
    (star.dim_users_latest_level, star.DIM_USERS_LATEST_LEVEL_SQL, ()),
    (star.dim_users_lake, star.DIM_USERS_LAKE_SQL, ()),
    (star.dim_users_distinct, star.DIM_USERS_DISTINCT_SQL, ()),
    (star.dim_time_millis, star.DIM_TIME_MILLIS_SQL, ()),
    (star.dim_time_lake, star.DIM_TIME_LAKE_SQL, ()),
    (star.dim_time_seconds, star.DIM_TIME_SECONDS_SQL, ()),
    (star.dim_time_checked, star.DIM_TIME_CHECKED_SQL, ()),
    (star.fact_plays_upsert, star.FACT_PLAYS_UPSERT_SQL, ()),
    (star.fact_plays_warehouse, star.FACT_PLAYS_WAREHOUSE_SQL, ()),
    (star.fact_plays_checked, star.FACT_PLAYS_CHECKED_SQL, ()),
    (star.fact_plays_lake, star.FACT_PLAYS_LAKE_SQL, ()),
    (analytics.catalog_match_rate_daily, analytics.CATALOG_MATCH_RATE_DAILY_SQL, ()),
    (analytics.top_songs_daily, analytics.TOP_SONGS_DAILY_SQL, ()),
    (analytics.top_artists_monthly, analytics.TOP_ARTISTS_MONTHLY_SQL, ()),
    (analytics.song_play_counts, analytics.SONG_PLAY_COUNTS_SQL, ()),
    (analytics.plays_by_hour_weekday, analytics.PLAYS_BY_HOUR_WEEKDAY_SQL, ()),
    (analytics.daily_active_users, analytics.DAILY_ACTIVE_USERS_SQL, ()),
    (analytics.error_rate_daily, analytics.ERROR_RATE_DAILY_SQL, ()),
    (analytics.upgrade_funnel_daily, analytics.UPGRADE_FUNNEL_DAILY_SQL, ()),
    (analytics.plays_by_state, analytics.PLAYS_BY_STATE_SQL, ()),
    (analytics.session_summary, analytics.SESSION_SUMMARY_SQL, ()),
    (analytics.session_length_histogram, analytics.SESSION_LENGTH_HISTOGRAM_SQL, ()),
    (analytics.user_listening_summary, analytics.USER_LISTENING_SUMMARY_SQL, ()),
    (analytics.repeat_listens_daily, analytics.REPEAT_LISTENS_DAILY_SQL, ()),
    (analytics.listening_streaks, analytics.LISTENING_STREAKS_SQL, ()),
    (analytics.sessions_by_inactivity, analytics.SESSIONS_BY_INACTIVITY_SQL, ()),
    (analytics.level_history, analytics.LEVEL_HISTORY_SQL, ()),
    (analytics.user_name_changes, analytics.USER_NAME_CHANGES_SQL, ()),
    (analytics.cohort_retention_weekly, analytics.COHORT_RETENTION_WEEKLY_SQL, ()),
    (analytics.concurrent_sessions_hourly, analytics.CONCURRENT_SESSIONS_HOURLY_SQL, ()),
]


@pytest.mark.parametrize("query,sql,exclude", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, con, query, sql, exclude):
    assert_same(query(spark, root), con, sql, exclude)
