"""Exact final results of the streaming jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from funnelry.sources.feeds import read_feed
from funnelry.streaming import exact

CASES = [
    (exact.event_counts_hourly, "raw_events", exact.STREAM_EVENT_COUNTS_HOURLY_SQL),
    (exact.sessionize_accepted, "raw_events", exact.STREAM_SESSIONIZE_SQL),
    (exact.user_stage_progress, "raw_events", exact.STREAM_USER_STAGE_PROGRESS_SQL),
    (exact.daily_revenue, "raw_conversions", exact.STREAM_DAILY_REVENUE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,feed,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_matches_sql(spark, scale, fn, feed, sql):
    src = data_dir(scale)
    assert_same_rows(fn(read_feed(spark, src, feed)), duck_for(src), sql)
