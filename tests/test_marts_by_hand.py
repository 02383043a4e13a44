"""The monthly funnel and the cohort mart on small inputs worked out by hand, and stored builds.

All rows here are made up for the tests.
"""

from __future__ import annotations

import gc
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from funnelry import queries
from funnelry.functions.dates import parse_date
from funnelry.functions.numbers import to_money
from funnelry.operators import attribution, segments
from funnelry.plans import jobs
from funnelry.plans.layers import Layers
from funnelry.session import materialize
from funnelry.sources import feeds
from funnelry.sources.warehouse import QUARANTINE, RAW, Warehouse

T0 = "2024-01-01 00:00:00"
ROWS = {
    "raw_users": [
        ("A", "2024-01-03", "2024-01-05", "2024-02-01", "Email", "UK", "mobile"),
        ("B", "2024-01-20", "2024-02-02", "", "Email", "UK", "desktop"),
        ("C", "2024-01-31", "", "", "Direct", "USA", "mobile"),
        ("D", "2024-02-10", "2024-02-10", "2024-02-11", "Direct", "USA", "mobile"),
        ("E", "n/a", "", "", "Direct", "USA", "mobile"),
    ],
    "raw_signups": [
        ("S1", "A", "2024-01-05", "email", "failed"),
        ("S2", "A", "2024-01-05", "email", "completed"),
        ("S3", "B", "2024-02-02", "google", "completed"),
        ("S4", "C", "", "google", "pending"),
        ("S5", "D", "2024-02-10", "sso", "completed"),
    ],
    "raw_conversions": [
        ("C1", "A", "2024-02-03", "subscription_purchase", 10.0, "Basic"),
        ("C2", "A", "2024-02-20", "refund", -4.5, "Basic"),
        ("C3", "D", "2024-03-01", "subscription_purchase", 99.99, "Team"),
    ],
    "raw_sessions": [],
    "raw_events": [],
}


def _feeds(spark, rows=ROWS):
    out = {}
    for name, feed in feeds.FEEDS.items():
        ddl = ", ".join(f"{f.name} {'double' if f.name == 'revenue' else 'string'}" for f in feed.schema.fields)
        made = spark.createDataFrame([(*r, T0) for r in rows[name]], ddl)
        out[name] = made.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    return out


def test_monthly_funnel_by_hand(spark):
    got = {r[0]: tuple(r)[1:] for r in Layers(_feeds(spark)).fct_funnel_monthly.collect()}
    got.pop(None, None)
    # visitors, signups, activations, buyers, revenue and their rates
    assert got == {
        "2024-01": (3, 1, 0, 0, 0.0, 33.33, 0.0, 0.0, 0.0),
        "2024-02": (1, 2, 2, 1, 5.5, 200.0, 200.0, 100.0, 50.0),
    }


def test_cohorts_by_hand(spark):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in Layers(_feeds(spark)).fct_conversion_cohorts.collect()}
    # users, with a signup attempt, activated, buyers, revenue and their rates
    assert got == {
        ("2024-01", "Email"): (2, 2, 1, 1, 5.5, 100.0, 50.0, 50.0),
        ("2024-01", "Direct"): (1, 1, 0, 0, 0.0, 100.0, 0.0, 0.0),
        ("2024-02", "Direct"): (1, 1, 1, 1, 99.99, 100.0, 100.0, 100.0),
        (None, "Direct"): (1, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    }


def test_comparison_of_two_segments(spark):
    base = Layers(_feeds(spark)).user_funnel_base
    a, b = segments.segment_filter(base, devices=["mobile"]), segments.segment_filter(base, devices=["desktop"])
    got = {r.metric: tuple(r)[1:] for r in segments.segment_comparison(a, b).collect()}
    assert len(got) == 11
    assert got["total_visitors"] == (4.0, 1.0, -3.0)
    assert got["signup_rate_pct"] == (50.0, 100.0, 50.0)
    assert got["activation_to_conversion_rate_pct"] == (100.0, None, None)
    swapped = {r.metric: tuple(r)[1:] for r in segments.segment_comparison(b, a).collect()}
    assert swapped["total_revenue"] == (0.0, 105.49, 105.49)


def test_an_open_result_outlives_later_builds(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-builds-"))
    first = jobs.build_warehouse(spark, _feeds(spark), wh)
    other = Warehouse(spark, wh.root)
    fewer = ROWS | {"raw_signups": ROWS["raw_signups"][:1]}
    second = jobs.build_warehouse(spark, _feeds(spark, fewer), other)
    count = lambda df: {r.table_name: r.row_count for r in df.collect()}["raw_signups"]
    assert (count(first), count(second)) == (5, 1)
    assert Warehouse(spark, wh.root).read(RAW, "raw_signups").count() == 1


def test_a_build_that_stops_half_way_changes_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-builds-"))
    jobs.build_warehouse(spark, _feeds(spark), wh)
    with pytest.raises(RuntimeError):
        with wh.build():
            wh.write(spark.range(1), RAW, "raw_users")
            raise RuntimeError("stopped")
    for seen in (wh, Warehouse(spark, wh.root)):
        assert seen.read(RAW, "raw_users").count() == 5


def test_reports_follow_new_deliveries(spark, tmp_path):
    write = lambda rows: [df.write.mode("overwrite").parquet(str(tmp_path / f"{n}.parquet")) for n, df in _feeds(spark, rows).items()]
    count = lambda: {r.table_name: r.row_count for r in queries.table_row_counts(spark, str(tmp_path)).collect()}["stg_signups"]
    write(ROWS)
    assert count() == 5
    write(ROWS | {"raw_signups": ROWS["raw_signups"][:2]})
    assert count() == 2


def test_no_failing_row_gives_zeros(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-builds-"))
    jobs.build_warehouse(spark, _feeds(spark, dict.fromkeys(ROWS, ())), wh)
    counts = {r.rule: r.failing_rows for r in jobs.validate_and_quarantine(wh).collect()}
    assert set(counts.values()) == {0} and wh.read(QUARANTINE, "violations").count() == 0


def test_user_extract_is_written(spark):
    src = data_dir("sf0.001")
    got = queries.segment_user_detail(spark, src, channels=["Direct"])
    rows = [(r.cohort_month or "", r.user_id) for r in got.collect()]
    assert rows == sorted(rows) and rows
    assert all("extract/segment_user_detail" in f for f in got.inputFiles())


def test_csv_files_with_different_column_orders(spark, tmp_path):
    folder = tmp_path / "new 100% deliveries" / "raw_signups.csv"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text('signup_id,user_id,signup_date,signup_method,signup_status,received_at\nS1,U1,2024-01-02,"a ""b"", c",failed,2024-01-03 00:00:00\n')
    (folder / "b.csv").write_text("user_id,signup_id,received_at,signup_method,signup_status,signup_date\nU2,S2,2024-01-03 00:00:00,sso,completed,\n")
    got = {r.signup_id: r for r in feeds.read_csv_feed(spark, str(folder), "raw_signups").collect()}
    assert got["S1"].user_id == "U1" and got["S1"].signup_method == 'a "b", c'
    assert got["S2"].user_id == "U2" and got["S2"].signup_date is None


def test_values_that_look_right_but_are_not(spark):
    row = spark.createDataFrame([("2024-01-05\n", 1e17, 12.345)], "d string, big double, fine double")
    assert tuple(row.select(parse_date(F.col("d")), to_money(F.col("big")), to_money(F.col("fine").cast("double"))).first())[:2] == (None, None)


def test_sources_named_like_states_stay_sources(spark):
    sessions = spark.sql("select 's' session_id, 'u' user_id, timestamp'2024-01-01 01:00:00' session_start, 'start' traffic_source")
    bought = spark.sql("select 'u' user_id, date'2024-01-01' conversion_date, 'renewal' conversion_type")
    assert [tuple(r) for r in attribution.markov_channel_attribution(bought, sessions).collect()] == [("start", 1.0, 1.0)]


def test_checkpoints_go_when_nothing_refers_to_them(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    files = lambda: {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names}
    before = files()
    kept = materialize(spark.range(1000))
    made = files() - before
    assert kept.count() == 1000 and made
    del kept
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.25)
        if not made & files():
            return
    raise AssertionError("the checkpoint is still there")
