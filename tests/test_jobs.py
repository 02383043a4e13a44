"""Warehouse jobs: what they store, empty selections and the quarantine table."""

from __future__ import annotations

import tempfile

from conftest import data_dir
from funnelry.plans import jobs
from funnelry.sources import feeds
from funnelry.sources.warehouse import QUARANTINE, REPORT, Warehouse


def _built(spark) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-jobs-"))
    jobs.build_warehouse(spark, feeds.read_feeds(spark, data_dir("sf0.001")), wh)
    return wh


def test_default_selection_stores_every_output(spark):
    wh = _built(spark)
    head = jobs.segment_dashboard_refresh(wh).collect()[0]
    assert head.total_visitors > 0
    detail = wh.read(REPORT, "segment/segment_user_detail").count()
    assert detail == wh.read("mart", "user_funnel_base").count()
    export = wh.read(REPORT, "export/segment_monthly_funnel").collect()
    assert export and all(r.total_revenue.startswith("£") for r in export)


def test_kpi_report_and_quarantine(spark):
    wh = _built(spark)
    counts = {r.query_name: r.row_count for r in jobs.kpi_report(wh).collect()}
    assert list(counts) == list(jobs.KPI_QUERIES) and counts["kpi_business_summary"] == 1
    rules = {r.rule: r.failing_rows for r in jobs.validate_and_quarantine(wh).collect()}
    stored = wh.read(QUARANTINE, "violations")
    assert sum(rules.values()) == stored.count()
    for rule, n in rules.items():
        assert stored.where(stored.rule == rule).count() == n
