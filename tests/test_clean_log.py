"""Reports over a materialized cleaned log equal the same reports over the raw log."""

import pytest

from playmart.plans import analytics, events
from playmart.session import fresh_path
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def clean(spark, root):
    return events.write_clean_event_log(spark, root, fresh_path(spark, "clean-log"))


def test_materialized_log_has_one_row_per_position(spark, root, clean):
    assert clean.count() == clean.select("sessionId", "itemInSession").distinct().count()
    assert clean.count() == events.clean_event_log(spark, root).count()


@pytest.mark.parametrize("name", sorted(analytics.USES))
def test_report_over_materialized_log(spark, root, clean, name):
    fn = getattr(analytics, name)
    assert spark_rows(fn(spark, root, clean=clean)) == spark_rows(fn(spark, root))


def test_materialized_log_is_read_by_column(spark, root, clean):
    df = analytics.error_rate_daily(spark, root, clean=clean)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:int,ts:bigint>" in plan
    assert "Exchange hashpartitioning(sessionId" not in plan


def test_other_consumers_accept_the_materialized_log(spark, root, clean):
    from playmart.plans import graph, reports
    assert spark_rows(reports.unmatched_songs_report(spark, root, clean=clean)) == \
        spark_rows(reports.unmatched_songs_report(spark, root))
    assert spark_rows(graph.co_listened_artists(spark, root, clean=clean)) == \
        spark_rows(graph.co_listened_artists(spark, root))
