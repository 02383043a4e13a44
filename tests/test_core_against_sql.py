"""Staging, marts and KPIs against independent DuckDB statements over the same feeds."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from funnelry import queries
from funnelry.operators import segments


SEGMENT_CASES = [
    (queries.user_funnel_base, segments.USER_FUNNEL_BASE_SQL),
    (queries.segment_options, segments.SEGMENT_OPTIONS_SQL),
    (queries.segment_monthly_funnel, segments.SEGMENT_MONTHLY_FUNNEL_SQL),
    (queries.segment_channel_summary, segments.SEGMENT_CHANNEL_SUMMARY_SQL),
    (queries.device_funnel_summary, segments.DEVICE_FUNNEL_SUMMARY_SQL),
    (queries.segment_country_summary, segments.SEGMENT_COUNTRY_SUMMARY_SQL),
    (queries.segment_plan_summary, segments.SEGMENT_PLAN_SUMMARY_SQL),
    (queries.segment_headline_kpis, segments.SEGMENT_HEADLINE_KPIS_SQL),
    (queries.channel_conversion_lift, segments.CHANNEL_CONVERSION_LIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SEGMENT_CASES, ids=[c[0].__name__ for c in SEGMENT_CASES])
def test_segments_match_sql(spark, scale, query, sql):
    src = data_dir(scale)
    con = duck_for(src)
    assert_same_rows(query(spark, src), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_user_detail_order(spark, scale):
    src = data_dir(scale)
    con = duck_for(src)
    assert_same_rows(
        queries.segment_user_detail(spark, src), con, segments.SEGMENT_USER_DETAIL_SQL,
        ordered=True,
    )
