"""Plan shape (no Python evaluation, no cartesian products, pruned scans) and CSV ingest."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from funnelry import queries
from funnelry.sources import feeds

PLANNED = [
    "stg_events", "fct_funnel_monthly", "fct_channel_performance", "fct_conversion_cohorts",
    "kpi_business_summary", "kpi_revenue_by_plan", "user_funnel_base", "segment_monthly_funnel",
    "segment_headline_kpis", "funnel_cube_channel_country_device", "dedupe_events",
    "sessionize_events", "session_activity_summary", "top_session_paths", "daily_active_users",
    "event_name_daily_pivot", "check_primary_keys", "check_foreign_keys", "column_null_profile",
    "latest_user_records", "user_record_history", "plan_switch_transitions",
    "attribution_first_touch", "attribution_last_touch", "attribution_linear",
    "retention_after_conversion", "cohort_activity_retention", "stage_lag_by_channel",
    "daily_signup_anomalies", "approx_session_duration_quantiles",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_eval_or_cartesian_product(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def _scanned_columns(df) -> list[set[str]]:
    plan = _plan(df)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [{c.split("#")[0] for c in s.split(",")} for s in scans]


def test_scans_read_only_used_columns(spark):
    for cols in _scanned_columns(queries.daily_active_users(spark, data_dir("sf0.001"))):
        assert cols <= {"event_id", "user_id", "event_time", "received_at"}, cols
    for cols in _scanned_columns(queries.fct_funnel_monthly(spark, data_dir("sf0.001"))):
        assert "device_type" not in cols and "acquisition_channel" not in cols, cols


@pytest.mark.parametrize("name", ["fct_conversion_cohorts", "sessionize_events",
                                  "plan_switch_transitions", "attribution_last_touch"])
def test_same_result_under_other_partition_counts(spark, name):
    src = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(str, spark_rows(getattr(queries, name)(spark, src))))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(str, spark_rows(getattr(queries, name)(spark, src))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_csv_feed_binds_by_name_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="funnelry-csv-")
    path = os.path.join(folder, "raw_users.csv")
    # Made-up feed file: reordered columns, an all-digit id and the country code NA.
    with open(path, "w", encoding="utf-8") as f:
        f.write("country,user_id,device_type,first_seen_date,signup_date,activation_date,"
                "acquisition_channel,received_at\n")
        f.write("NA,007,mobile,2024-01-02,,,Direct,2024-01-02 10:00:00\n")
    df = feeds.read_csv_feed(spark, path, "raw_users")
    row = df.collect()[0]
    assert (row.user_id, row.country, row.signup_date) == ("007", "NA", None)
    assert df.columns == feeds.USERS.columns
    missing = os.path.join(folder, "bad.csv")
    with open(missing, "w", encoding="utf-8") as f:
        f.write("user_id,received_at\nu1,2024-01-01 00:00:00\n")
    with pytest.raises(feeds.FeedError):
        feeds.read_csv_feed(spark, missing, "raw_users")


def test_csv_round_trip_loads_the_same_raw_tables(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="funnelry-csvfeeds-")
    delivered = feeds.read_feeds(spark, src)
    for name, df in delivered.items():
        # Spark's CSV writer trims text by default; a delivered feed keeps it.
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, f"{name}.csv")))
    from_csv = feeds.read_csv_feeds(spark, folder)
    for name in feeds.FEED_NAMES:
        # A CSV field cannot tell empty from missing: the CSV rule reads both as NULL.
        as_csv = delivered[name].select(*[
            F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in delivered[name].dtypes
        ])
        a = feeds.load_latest(as_csv, feeds.FEEDS[name])
        b = feeds.load_latest(from_csv[name], feeds.FEEDS[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
