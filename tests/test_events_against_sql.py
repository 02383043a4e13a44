"""Event and session analyses against independent DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from funnelry import queries
from funnelry.operators import events

CASES = [
    (queries.dedupe_events, events.DEDUPE_EVENTS_SQL),
    (queries.sessionize_events, events.SESSIONIZE_EVENTS_SQL),
    (queries.session_activity_summary, events.SESSION_ACTIVITY_SUMMARY_SQL),
    (queries.landing_page_performance, events.LANDING_PAGE_PERFORMANCE_SQL),
    (queries.traffic_source_monthly, events.TRAFFIC_SOURCE_MONTHLY_SQL),
    (queries.event_sequence_funnel, events.EVENT_SEQUENCE_FUNNEL_SQL),
    (queries.top_session_paths, events.TOP_SESSION_PATHS_SQL),
    (queries.daily_active_users, events.DAILY_ACTIVE_USERS_SQL),
    (queries.event_name_daily_pivot, events.EVENT_NAME_DAILY_PIVOT_SQL),
    (queries.late_arrival_report, events.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    src = data_dir(scale)
    con = duck_for(src)
    assert_same_rows(query(spark, src), con, sql)


def test_approx_daily_active_users_within_bound(spark):
    src = data_dir("sf0.01")
    exact = {r.activity_date: r for r in queries.daily_active_users(spark, src).collect()}
    approx = queries.approx_daily_active_users(spark, src).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.activity_date]
        assert r.events == e.events
        if e.active_users:
            assert r.active_users_approx >= 1
            assert abs(r.active_users_approx - e.active_users) <= 0.1 * e.active_users
