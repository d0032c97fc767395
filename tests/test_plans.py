"""Physical plans: filters reach the scan, no row-at-a-time Python, no cartesian products."""

import pytest

from playmart.plans import analytics, reports, star
from playmart.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_projection_reach_the_scan(spark, root):
    plan = _plan(star.dim_time_millis(spark, root))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


@pytest.mark.parametrize("query", [
    star.fact_plays_upsert, star.fact_plays_warehouse, star.fact_plays_checked, star.fact_plays_lake,
    analytics.top_songs_daily, analytics.level_history, analytics.sessions_by_inactivity,
    analytics.concurrent_sessions_hourly, reports.file_manifest, reports.fuzzy_catalog_match,
])
def test_no_python_rows_or_cartesian_products(spark, root, query):
    plan = _plan(query(spark, root))
    for bad in ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_scan_reads_declared_schema(spark, root):
    df = tables.activity_log(spark, root).select("ts")
    assert "ReadSchema: struct<ts:bigint>" in _plan(df)


def test_cleaned_log_reports_read_only_their_columns(spark, root):
    plan = _plan(analytics.error_rate_daily(spark, root))
    assert "ReadSchema: struct<itemInSession:int,sessionId:bigint,status:int,ts:bigint,file_path:string>" in plan


def test_top_one_and_top_ten_are_limited_before_the_shuffle(spark, root):
    from playmart.plans import events
    for df in [events.clean_event_log(spark, root), analytics.top_songs_daily(spark, root)]:
        plan = _plan(df)
        lines = plan.split("\n")
        limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        # a group limit sits below (after, in the printed tree) some exchange: the partial one
        assert limits and any(i > min(exchanges) for i in limits)
