"""KPI reads, leaders, reports and warehouse jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from funnelry import queries
from funnelry.operators import purchases, quality, segments
from funnelry.plans import jobs

JOBS = [
    (queries.reload_raw_feeds, jobs.RELOAD_RAW_FEEDS_SQL),
    (queries.materialize_staging, jobs.MATERIALIZE_STAGING_SQL),
    (queries.materialize_marts, jobs.MATERIALIZE_MARTS_SQL),
    (queries.build_warehouse, jobs.BUILD_WAREHOUSE_SQL),
    (queries.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL),
    (queries.kpi_report, jobs.KPI_REPORT_SQL),
    (queries.validate_and_quarantine, quality.VALIDATE_AND_QUARANTINE_SQL),
    (queries.segment_dashboard_refresh, segments.SEGMENT_HEADLINE_KPIS_SQL),
    (queries.merge_feed_deliveries, jobs.MERGE_FEED_DELIVERIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001"])
@pytest.mark.parametrize("query,sql", JOBS, ids=[c[0].__name__ for c in JOBS])
def test_job_reports_match_sql(spark, scale, query, sql):
    src = data_dir(scale)
    assert_same_rows(query(spark, src), duck_for(src), sql)
