"""Load rule, refused reloads, incremental merge law and the incremental funnel refresh."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from funnelry.plans import incremental, jobs
from funnelry.sources import feeds
from funnelry.sources.warehouse import RAW, Warehouse


def _fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="funnelry-wh-"))


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_load_rule_keeps_latest_and_null_keys(spark):
    # Made-up deliveries: a superseded record, an exact repeat and two NULL-key rows.
    df = spark.createDataFrame(
        [
            ("C1", "u1", "2024-01-01", "renewal", 10.0, "Basic", "2024-01-01 00:00:00"),
            ("C1", "u1", "2024-01-01", "renewal", 12.0, "Basic", "2024-01-02 00:00:00"),
            ("C1", "u1", "2024-01-01", "renewal", 12.0, "Basic", "2024-01-02 00:00:00"),
            (None, "u2", "2024-01-03", "renewal", 5.0, "Team", "2024-01-03 00:00:00"),
            (None, "u2", "2024-01-03", "renewal", 5.0, "Team", "2024-01-03 00:00:00"),
            (" C1", "u3", "2024-01-04", "renewal", 7.0, "Team", "2024-01-01 00:00:00"),
        ],
        "conversion_id string, user_id string, conversion_date string, conversion_type string, "
        "revenue double, plan_name string, received_at string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    loaded = feeds.load_latest(df, feeds.CONVERSIONS)
    got = _rows(loaded.select("conversion_id", "revenue"))
    assert got == sorted([("C1", "12.0"), ("None", "5.0"), ("None", "5.0"), (" C1", "7.0")])
    assert feeds.key_clashes(df, feeds.CONVERSIONS).count() == 0


def test_key_clash_refuses_reload_and_keeps_tables(spark):
    wh = _fresh_warehouse(spark)
    src = data_dir("sf0.001")
    delivered = feeds.read_feeds(spark, src)
    jobs.reload_raw_feeds(spark, delivered, wh)
    before = wh.read(RAW, "raw_users").count()
    # Made-up clash: the same key delivered twice at one time with different values.
    clash = spark.createDataFrame(
        [("USER9", "2024-01-01", "", "", "Direct", "UK", "mobile", "2030-01-01 00:00:00"),
         ("USER9", "2024-01-02", "", "", "Direct", "UK", "mobile", "2030-01-01 00:00:00")],
        "user_id string, first_seen_date string, signup_date string, activation_date string, "
        "acquisition_channel string, country string, device_type string, received_at string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    bad = dict(delivered, raw_users=delivered["raw_users"].unionByName(clash))
    with pytest.raises(feeds.FeedError):
        jobs.reload_raw_feeds(spark, bad, wh)
    missing = {k: v for k, v in delivered.items() if k != "raw_events"}
    with pytest.raises(feeds.FeedError):
        jobs.reload_raw_feeds(spark, missing, wh)
    assert wh.read(RAW, "raw_users").count() == before


def test_missing_column_is_refused(spark):
    src = data_dir("sf0.001")
    df = spark.read.parquet(feeds.feed_path(src, "raw_users")).drop("country")
    with pytest.raises(feeds.FeedError):
        feeds.bind_by_name(df, feeds.USERS)


def test_reload_twice_gives_same_tables(spark):
    wh = _fresh_warehouse(spark)
    src = data_dir("sf0.001")
    first = _rows(jobs.build_warehouse(spark, feeds.read_feeds(spark, src), wh))
    users = _rows(wh.read(RAW, "raw_users"))
    second = _rows(jobs.build_warehouse(spark, feeds.read_feeds(spark, src), wh))
    assert first == second
    assert users == _rows(wh.read(RAW, "raw_users"))


def _batches(df, cuts):
    """Split deliveries into arrival batches at the given received_at cut points."""
    out, lo = [], None
    for hi in [*cuts, None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") > F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("received_at") <= F.lit(hi).cast("timestamp_ntz"))
        out.append(df.where(cond))
        lo = hi
    return out


def test_a_merge_stores_what_its_delivery_brought(spark, monkeypatch):
    # User records made up for the test: 200 at first, then 3 of them again and 1 new a day.
    monkeypatch.setattr(incremental, "MOST_PARTS", 4)
    table = incremental.MergedFeed(_fresh_warehouse(spark), "raw_users")
    rows, states = [], []
    for day in range(1, 8):
        ids = range(200) if day == 1 else [day, day + 1, 7, 300 + day]
        rows += [(f"U{i}", f"2025-01-0{day}", None, None, None, None, None, datetime(2025, 1, day, 0, 0, 0, i)) for i in ids]
        table.merge(spark.createDataFrame(rows, feeds.USERS.schema))
        states.append(_rows(feeds.load_latest(spark.createDataFrame(rows, feeds.USERS.schema), feeds.USERS)))
        assert table.changes.read(day).count() == len(set(ids))
    # Every version stays readable, also those before the changes were put together.
    assert [_rows(table.read(day)) for day in range(1, 8)] == states
    assert table.wholes.tags() == {1: 5} and len(table._parts(7)) == 3
    assert {r["user_id"] for r in table.changed(5, 7).collect()} == {"U6", "U7", "U8", "U306", "U307"}
    late = [(f"U{i}", str(n), None, None, None, None, None, datetime(2025, 2, 1)) for n, i in enumerate([1, 1])]
    with pytest.raises(feeds.FeedError):
        table.merge(spark.createDataFrame(late, feeds.USERS.schema))
    assert table.latest_version() == 7


def test_versioned_table_ignores_uncommitted_data(spark):
    wh = _fresh_warehouse(spark)
    t = incremental.VersionedTable(wh, "x", "t")
    v1 = t.write_new(spark.range(3))
    # An interrupted write: data without a commit marker is never read.
    spark.range(10).write.parquet(os.path.join(t.base, "data", f"v={v1 + 1}", "a=stale"))
    assert t.latest_version() == v1 and t.read(v1).count() == 3
    v2 = t.write_new(spark.range(5), tag=7, note="n")
    assert v2 == v1 + 1 and t.read(t.latest_version()).count() == 5
    assert t.latest_commit() == (v2, 7, "n")


def test_a_feed_is_loaded_and_checked_in_one_shuffle(spark):
    # Made-up users: one delivered twice, one corrected later.
    rows = [("u1", "2024-01-01", "1"), ("u1", "2024-01-01", "1"), ("u2", "2024-01-02", "1"), ("u2", "2024-01-03", "2")]
    texts = spark.createDataFrame(rows, "user_id string, first_seen_date string, day string")
    users = texts.select(
        "user_id", "first_seen_date", *(F.lit("x").alias(c) for c in feeds.USERS.columns[2:-1]),
        F.concat(F.lit("2024-02-0"), "day").cast("timestamp_ntz").alias("received_at"),
    )
    loaded = feeds.load_checked(users, feeds.USERS)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, feeds.load_latest(users, feeds.USERS).collect()))
    assert loaded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
    clashing = users.unionByName(users.where("user_id = 'u1'").withColumn("country", F.lit("y")))
    with pytest.raises(Exception, match="two different rows share user_id=u1"):
        feeds.load_checked(clashing, feeds.USERS).collect()
