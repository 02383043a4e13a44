"""Hand-made inputs for the metric definitions that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnelry.functions.dates import parse_date, parse_timestamp
from funnelry.operators import attribution, kpis, quality, segments
from funnelry.plans.layers import Layers
from funnelry.sources.feeds import FEEDS

T0 = "2024-01-01 00:00:00"


def _raw(spark, name, rows):
    feed = FEEDS[name]
    ddl = ", ".join(f"{f.name} {'double' if f.name == 'revenue' else 'string'}"
                    for f in feed.schema.fields)
    filled = [tuple(r) + (T0,) * (len(feed.columns) - len(r)) for r in rows]
    df = spark.createDataFrame(filled, ddl) if filled else spark.createDataFrame([], ddl)
    return df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def _layers(spark, users=(), signups=(), conversions=(), sessions=(), events=()):
    return Layers({
        "raw_users": _raw(spark, "raw_users", users),
        "raw_signups": _raw(spark, "raw_signups", signups),
        "raw_conversions": _raw(spark, "raw_conversions", conversions),
        "raw_sessions": _raw(spark, "raw_sessions", sessions),
        "raw_events": _raw(spark, "raw_events", events),
    })


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _user(uid, first, signup="", act="", channel="Direct", country="UK", device="mobile"):
    return (uid, first, signup, act, channel, country, device)


def _base(lay):
    return segments.segment_filter(lay.user_funnel_base)


def test_calendar_and_cohort_funnels_count_signups_in_different_months(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10", "2024-02-02"), _user("B", "2024-02-05")],
        signups=[("S1", "A", "2024-02-02", "email", "completed")],
    )
    calendar = _by(lay.fct_funnel_monthly, "funnel_month")
    cohort = _by(segments.segment_monthly_funnel(_base(lay)), "cohort_month")
    assert calendar["2024-01"]["total_signups"] == 0 and calendar["2024-02"]["total_signups"] == 1
    assert cohort["2024-01"]["total_signups"] == 1 and cohort["2024-02"]["total_signups"] == 0


def test_month_without_visitors_and_rates_above_100(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10")],
        signups=[("S1", "A", "2024-01-11", "email", "completed"),
                 ("S2", "X", "2024-01-12", "email", "completed")],
        conversions=[("C1", "A", "2024-03-01", "renewal", 10.0, "Basic")],
    )
    calendar = _by(lay.fct_funnel_monthly, "funnel_month")
    assert set(calendar) == {"2024-01"}
    assert calendar["2024-01"]["signup_rate_pct"] == 200.0
    channel = _by(lay.fct_channel_performance, "acquisition_channel")
    assert channel["Direct"]["total_revenue"] == 10.0


def test_signed_up_means_an_attempt_in_cohorts_but_a_date_elsewhere(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10")],
        signups=[("S1", "A", "2024-01-11", "email", "failed")],
    )
    assert _by(lay.fct_conversion_cohorts, "cohort_month")["2024-01"]["signed_up_users"] == 1
    assert lay.fct_funnel_monthly.collect()[0]["total_signups"] == 1
    assert _by(lay.fct_channel_performance, "acquisition_channel")["Direct"]["total_signups"] == 0
    assert kpis.kpi_business_summary(lay.dim_user, lay.rollup).collect()[0]["total_signups"] == 0
    assert lay.user_funnel_base.collect()[0]["did_signup"] == 0


def test_repeat_buyer_counts_once_and_rate_is_half(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10", "2024-01-11"), _user("B", "2024-01-10")],
        conversions=[("C1", "A", "2024-01-12", "subscription_purchase", 10.0, "Basic"),
                     ("C2", "A", "2024-02-12", "renewal", 10.0, "Basic"),
                     ("C3", "A", "2024-03-12", "renewal", 10.0, "Basic")],
    )
    k = kpis.kpi_business_summary(lay.dim_user, lay.rollup).collect()[0]
    assert (k.total_users, k.total_signups, k.total_converted_users) == (2, 1, 1)
    assert k.visitor_to_conversion_rate_pct == 50.0 and k.total_revenue == 30.0


def test_plan_credit_differs_between_kpi_and_segment(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10", "2024-01-11")],
        conversions=[("C1", "A", "2024-01-12", "subscription_purchase", 90.0, "Pro"),
                     ("C2", "A", "2024-02-12", "upgrade", 50.0, "Growth")],
    )
    by_plan = _by(kpis.kpi_revenue_by_plan(lay.stg_conversions), "plan_name")
    assert set(by_plan) == {"Pro", "Growth"}
    seg = _by(segments.segment_plan_summary(_base(lay)), "plan_name")
    assert set(seg) == {"Growth"} and seg["Growth"]["total_revenue"] == 140.0


def test_empty_segment_and_zero_denominators(spark):
    lay = _layers(spark, users=[_user("A", "2024-01-10"), _user("B", "2024-01-11")])
    monthly = segments.segment_monthly_funnel(_base(lay)).collect()[0]
    assert monthly.signup_to_conversion_rate_pct is None
    head = segments.segment_headline_kpis(_base(lay)).collect()[0]
    assert head.avg_revenue_per_converted_user == 0.0
    empty = segments.segment_filter(lay.user_funnel_base, channels=[])
    assert empty.count() == 0
    zero = segments.segment_headline_kpis(empty).collect()
    assert len(zero) == 1 and zero[0].total_visitors == 0
    assert zero[0].visitor_to_conversion_rate == 0.0
    assert segments.top_channel(segments.segment_channel_summary(empty)).count() == 0
    assert segments.largest_dropoff(segments.segment_headline_kpis(empty)).count() == 1


def test_null_groups_in_marts_and_blanks_in_the_base(spark):
    lay = _layers(spark, users=[(" A", None, "", "", None, "UK", "mobile")])
    assert lay.fct_channel_performance.collect()[0]["acquisition_channel"] is None
    assert lay.fct_funnel_monthly.collect()[0]["funnel_month"] is None
    row = lay.user_funnel_base.collect()[0]
    assert (row.acquisition_channel, row.cohort_month, row.user_id) == ("", "", "A")
    assert _base(lay).count() == 1


def test_one_in_32_is_3_13_everywhere(spark):
    users = [_user(f"U{i:02d}", "2024-01-10") for i in range(32)]
    lay = _layers(spark, users=users,
                  conversions=[("C1", "U00", "2024-01-12", "subscription_purchase", 1.0, "B")])
    assert lay.fct_channel_performance.collect()[0]["conversion_rate_pct"] == 3.13
    assert segments.segment_channel_summary(_base(lay)).collect()[0]["conversion_rate_pct"] == 3.13


def test_padded_duplicate_user_ids(spark):
    lay = _layers(spark, users=[_user("u1", "2024-01-10", "2024-01-11"),
                                _user(" u1", "2024-01-10", "2024-01-11")])
    assert lay.dim_user.count() == 1
    ch = lay.fct_channel_performance.collect()[0]
    assert (ch.total_users, ch.total_signups) == (1, 2)
    keys = quality.check_primary_keys(
        {n: lay.raw[n] for n in FEEDS}, {n: lay.staged(n) for n in
                                          ("stg_users", "stg_sessions", "stg_events",
                                           "stg_signups", "stg_conversions")})
    flagged = {(r.layer, r.table_name): r.duplicate_keys for r in keys.collect()}
    assert flagged[("feed", "raw_users")] == 0 and flagged[("staging", "stg_users")] == 1


def test_purchase_without_id_converts_only_where_any_row_counts(spark):
    lay = _layers(spark, users=[_user("A", "2024-01-10")],
                  conversions=[(None, "A", "2024-01-12", "subscription_purchase", 20.0, "B")])
    assert _by(lay.fct_conversion_cohorts, "cohort_month")["2024-01"]["converted_users"] == 1
    k = kpis.kpi_business_summary(lay.dim_user, lay.rollup).collect()[0]
    assert k.total_converted_users == 1
    ch = lay.fct_channel_performance.collect()[0]
    assert ch.total_converted_users == 0 and ch.total_revenue == 20.0
    base = lay.user_funnel_base.collect()[0]
    assert base.did_convert == 0 and base.total_revenue == 20.0


def test_date_text_rules(spark):
    texts = ["", "junk", "2024", "2024-02-30", "2024-01-31T23:30:00-02:00", "now",
             "02/10/2025", " 2024-01-01", "2024-01-01 10:15:00", "1700000000", "0000-00-00",
             "2024-01-10 20:57:59.139203"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.ts) for r in df.select(parse_date(F.col("t")).alias("d"),
                                          parse_timestamp(F.col("t")).alias("ts")).collect()]
    dates = [d for d, _ in got]
    assert dates[:4] == [None] * 4
    assert dates[4] == dt.date(2024, 2, 1)
    assert dates[5:8] == [None] * 3
    assert dates[8] == dt.date(2024, 1, 1)
    assert dates[9:11] == [None, None]
    assert got[11][1] is not None and got[11][1].microsecond == 0


def test_trimming_rules(spark):
    lay = _layers(spark, users=[("A", "2024-01-10", "", "", "\tDirect", "NA", " MOBILE ")])
    stg = lay.stg_users.collect()[0]
    assert (stg.device_type, stg.acquisition_channel, stg.country) == ("mobile", "\tDirect", "NA")
    assert lay.user_funnel_base.collect()[0].acquisition_channel == "Direct"


def test_unknown_buyer(spark):
    lay = _layers(spark, users=[_user("A", "2024-01-10")],
                  conversions=[("C1", "Z", "2024-01-12", "subscription_purchase", 9.0, "B")])
    assert lay.fct_funnel_monthly.collect()[0]["total_conversions"] == 1
    assert _by(kpis.kpi_revenue_by_plan(lay.stg_conversions), "plan_name")["B"]["total_revenue"] == 9
    assert lay.fct_channel_performance.collect()[0]["total_revenue"] == 0.0
    assert lay.fct_conversion_cohorts.collect()[0]["converted_users"] == 0
    orphans = _by(quality.check_foreign_keys(
        {n: lay.staged(n) for n in ("stg_users", "stg_sessions", "stg_events", "stg_signups",
                                     "stg_conversions")}), "child_table")
    assert orphans["stg_conversions"]["orphan_rows"] == 1


def test_independent_stage_flags_and_dropoff_ties(spark):
    lay = _layers(spark, users=[_user("A", "2024-01-10", "2024-01-11")],
                  conversions=[("C1", "A", "2024-01-12", "subscription_purchase", 9.0, "B")])
    head = segments.segment_headline_kpis(_base(lay))
    drop = segments.largest_dropoff(head).collect()[0]
    assert (drop.stage, drop.users_lost) == ("signup_to_activation", 1)
    tie = _layers(spark, users=[_user("A", "2024-01-10"), _user("B", "2024-01-10", "2024-01-11")])
    d = segments.largest_dropoff(segments.segment_headline_kpis(_base(tie))).collect()[0]
    assert (d.stage, d.users_lost) == ("visitor_to_signup", 1)


def test_leader_ties_go_to_the_smallest_key(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10", channel="Referral"), _user("B", "2024-01-10")],
        conversions=[("C1", "A", "2024-01-12", "subscription_purchase", 9.0, "B"),
                     ("C2", "B", "2024-01-12", "subscription_purchase", 9.0, "B")],
    )
    top = segments.top_channel(segments.segment_channel_summary(_base(lay))).collect()[0]
    assert top.acquisition_channel == "Direct"


def test_linear_touch_compares_a_purchase_day_in_two_blocks_at_most(spark):
    days = spark.range(400).select(
        F.lit("u").alias("user_id"), F.date_add(F.lit("1969-12-01").cast("date"), F.col("id").cast("int")).cast("timestamp").alias("_day_end"))
    blocks = attribution.window_blocks(days).groupBy("_day_end").count()
    assert blocks.count() == 400 and blocks.agg(F.max("count")).first()[0] == 2
