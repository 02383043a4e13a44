"""Publishing, conflicts, clean-up and erasure of stored warehouse tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from funnelry import queries
from funnelry.plans import jobs
from funnelry.sources import feeds
from funnelry.sources.warehouse import MART, RAW, REPORT, STAGING, Warehouse, WarehouseConflict


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="funnelry-warehouse-")


def test_jobs_that_write_different_tables_both_stay(spark, root):
    Warehouse(spark, root).write(spark.range(1), RAW, "a")
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    first.write(spark.range(5), RAW, "a")
    second.write(spark.range(2), REPORT, "b")
    now = Warehouse(spark, root)
    assert now.read(RAW, "a").count() == 5 and now.read(REPORT, "b").count() == 2


def test_a_job_on_replaced_inputs_is_refused(spark, root):
    Warehouse(spark, root).write(spark.range(1), RAW, "a")
    late = Warehouse(spark, root)
    old = late.read(RAW, "a")
    Warehouse(spark, root).write(spark.range(5), RAW, "a")
    with pytest.raises(WarehouseConflict):
        late.write(old, STAGING, "a")
    assert not late.exists(STAGING, "a") and not Warehouse(spark, root).exists(STAGING, "a")
    again = Warehouse(spark, root)
    again.write(again.read(RAW, "a"), STAGING, "a")
    again.write(again.read(RAW, "a").limit(3), RAW, "a")  # replacing what one has read oneself is no conflict
    again.write(again.read(STAGING, "a"), MART, "a")
    assert Warehouse(spark, root).read(MART, "a").count() == 5


def test_a_dashboard_refresh_runs_again_on_replaced_inputs(spark, root, monkeypatch):
    spark.conf.set("funnelry.warehouse.dir", root)
    refresh, runs = jobs.segment_dashboard_refresh, []

    def refresh_while_another_job_builds(wh):
        runs.append(wh.read(STAGING, "stg_users"))
        if len(runs) == 1:
            queries.build_warehouse(spark, data_dir("sf0.001"))
        return refresh(wh)

    monkeypatch.setattr(jobs, "segment_dashboard_refresh", refresh_while_another_job_builds)
    try:
        headline = queries.segment_dashboard_refresh(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.unset("funnelry.warehouse.dir")
    assert len(runs) == 2 and headline == queries.segment_headline_kpis(spark, data_dir("sf0.001")).collect()


def test_a_failed_build_publishes_nothing(spark, root):
    wh = Warehouse(spark, root)
    wh.write(spark.range(1), RAW, "a")
    with pytest.raises(ZeroDivisionError), wh.build():
        wh.write(spark.range(9), RAW, "a")
        1 / 0
    wh.write(spark.range(2), RAW, "b")
    assert wh.read(RAW, "a").count() == Warehouse(spark, root).read(RAW, "a").count() == 1


def test_clean_up_keeps_current_and_open_tables(spark, root):
    reader = Warehouse(spark, root)
    reader.write(spark.range(1), RAW, "a")
    result = reader.read(RAW, "a")
    stranger = os.path.join(root, RAW, "a", "stranger")
    os.mkdir(stranger)
    writer = Warehouse(spark, root)
    for n in (2, 3):
        writer.write(spark.range(n), RAW, "a")
    assert len(writer.clean_up()) == 1
    assert result.count() == 1 and Warehouse(spark, root).read(RAW, "a").count() == 3
    reader.close()
    assert len(writer.clean_up()) == 1 and writer.clean_up() == []
    assert Warehouse(spark, root).read(RAW, "a").count() == 3 and os.path.isdir(stranger)


def test_clean_up_frees_what_builds_left(spark, root):
    delivered = feeds.read_feeds(spark, data_dir("sf0.001"))
    for _ in range(2):
        wh = Warehouse(spark, root)
        counts = {tuple(r) for r in jobs.build_warehouse(spark, delivered, wh).collect()}
        wh.close()
    rows = jobs.clean_up_warehouse(wh).collect()
    assert {tuple(r)[:3] for r in rows} == counts and len(rows) == 15
    assert all(0 < r["bytes_after"] < r["bytes_before"] for r in rows)


def test_erased_users_leave_every_table(spark, root):
    wh = Warehouse(spark, root)
    jobs.build_warehouse(spark, feeds.read_feeds(spark, data_dir("sf0.001")), wh)
    raw = {n: wh.read(RAW, n).collect() for n in feeds.FEED_NAMES}
    jobs.write_user_detail(jobs.layers_for(wh).user_funnel_base, wh)
    user = next(r["user_id"] for r in raw["raw_sessions"] if r["user_id"] and r["user_id"].endswith("7")).strip(" ")
    gone = {r["session_id"].strip(" ") for r in raw["raw_sessions"] if (r["user_id"] or "").strip(" ") == user}

    def stays(row):
        owner = (row["user_id"] or "").strip(" ")
        return owner != user and not (not owner and "event_id" in row and (row["session_id"] or "").strip(" ") in gone)

    ids = spark.createDataFrame([(f" {user}",), ("nobody",), (None,)], "id string")
    report = {(r["layer"], r["table_name"]): r for r in jobs.erase_user_data(wh, ids).collect()}
    assert len(report) == 15
    for name, rows in raw.items():
        left = [r for r in rows if stays(r)]
        assert sorted(map(str, wh.read(RAW, name).collect())) == sorted(map(str, left))
        assert (report[RAW, name]["rows_before"], report[RAW, name]["rows_after"]) == (len(rows), len(left))
    assert report[RAW, "raw_users"]["rows_after"] == report[STAGING, "stg_users"]["rows_after"] < report[RAW, "raw_users"]["rows_before"]
    assert not wh.exists(REPORT, "extract/segment_user_detail")
    for layer in (RAW, STAGING, MART):
        for table in os.listdir(os.path.join(root, layer)):
            assert len(os.listdir(os.path.join(root, layer, table))) == 1
    assert all(r["rows_before"] == r["rows_after"] for r in jobs.erase_user_data(wh, ids).collect())


def test_erasing_spreads_the_rows_of_one_key(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, 'other', 'busy') AS user_id")
    gone = spark.createDataFrame([("other",), ("nobody",)], "gone string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = jobs.without(rows, F.col("user_id"), gone)
        tasks = left.groupBy(F.spark_partition_id()).count().collect()
        assert left.where("user_id = 'busy'").count() == left.count() == 18_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(r["count"] for r in tasks) < 9_000
