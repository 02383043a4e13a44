"""Reports that must agree with each other on clean input, and non-default segment selections.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from funnelry.operators import kpis, segments
from funnelry.plans.layers import Layers
from funnelry.sources.feeds import FEEDS

T0 = "2024-01-01 00:00:00"


def _raw(spark, name, rows):
    feed = FEEDS[name]
    ddl = ", ".join(f"{f.name} {'double' if f.name == 'revenue' else 'string'}"
                    for f in feed.schema.fields)
    filled = [tuple(r) + (T0,) for r in rows]
    return spark.createDataFrame(filled, ddl).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


def _clean_layers(spark):
    channels = ["Direct", "Email", "Referral"]
    users, signups, conversions = [], [], []
    for i in range(30):
        uid = f"U{i:03d}"
        signed = i % 3 != 0
        active = signed and i % 2 == 0
        users.append((uid, f"2024-0{1 + i % 3}-1{i % 9}", f"2024-0{1 + i % 3}-2{i % 9}" if signed else "",
                      f"2024-0{2 + i % 3}-0{1 + i % 8}" if active else "", channels[i % 3],
                      ["UK", "USA"][i % 2], ["mobile", "desktop"][i % 2]))
        if signed:
            signups.append((f"S{i:03d}", uid, f"2024-0{1 + i % 3}-2{i % 9}", "email", "completed"))
        if active and i % 4 == 0:
            conversions.append((f"C{i:03d}", uid, f"2024-0{3 + i % 3}-1{i % 9}",
                                "subscription_purchase", 10.0 + i, "Basic"))
    return Layers({
        "raw_users": _raw(spark, "raw_users", users),
        "raw_signups": _raw(spark, "raw_signups", signups),
        "raw_conversions": _raw(spark, "raw_conversions", conversions),
        "raw_sessions": _raw(spark, "raw_sessions", [
            ("X1", "U000", "2024-01-01 10:00:00", "2024-01-01 10:05:00", "Direct", "/", "mobile"),
        ]),
        "raw_events": _raw(spark, "raw_events", [("E1", "X1", "U000", "2024-01-01 10:00:00",
                                                   "page_view", "/")]),
    })


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_channel_mart_equals_segment_channel_summary(spark):
    lay = _clean_layers(spark)
    cols = ["acquisition_channel", "total_users", "total_signups", "total_activations",
            "total_converted_users", "total_revenue", "signup_rate_pct", "activation_rate_pct",
            "conversion_rate_pct"]
    seg = segments.segment_channel_summary(segments.segment_filter(lay.user_funnel_base))
    assert _rows(lay.fct_channel_performance, cols) == _rows(seg, cols)


def test_business_summary_agrees_with_headline(spark):
    lay = _clean_layers(spark)
    k = kpis.kpi_business_summary(lay.dim_user, lay.rollup).collect()[0]
    h = segments.segment_headline_kpis(segments.segment_filter(lay.user_funnel_base)).collect()[0]
    assert (k.total_users, k.total_signups, k.total_activations, k.total_converted_users,
            k.total_revenue, k.visitor_to_conversion_rate_pct) == (
        h.total_visitors, h.total_signups, h.total_activations, h.total_converted_users,
        h.total_revenue, h.visitor_to_conversion_rate)


def test_revenue_totals_agree_and_staging_keeps_rows(spark):
    lay = _clean_layers(spark)
    total = lay.stg_conversions.agg(F.sum("revenue")).collect()[0][0]
    by_plan = kpis.kpi_revenue_by_plan(lay.stg_conversions).agg(F.sum("total_revenue")).collect()[0][0]
    channel = lay.fct_channel_performance.agg(F.sum("total_revenue")).collect()[0][0]
    cohorts = lay.fct_conversion_cohorts.agg(F.sum("total_revenue")).collect()[0][0]
    plans = segments.segment_plan_summary(segments.segment_filter(lay.user_funnel_base)).agg(
        F.sum("total_revenue")).collect()[0][0]
    assert float(total) == by_plan == channel == cohorts == plans
    for raw, stg in (("raw_users", "stg_users"), ("raw_signups", "stg_signups"),
                     ("raw_conversions", "stg_conversions")):
        assert lay.raw[raw].count() == lay.staged(stg).count()


def test_non_default_selection_matches_a_plain_filter(spark):
    lay = Layers.from_feeds(spark, data_dir("sf0.01"))
    base = lay.user_funnel_base
    pdf = base.toPandas()
    channels = sorted(pdf.acquisition_channel.unique())[:3]
    countries = ["UK", "USA", "NA"]
    sel = segments.segment_filter(base, channels=channels, countries=countries,
                                  devices=["mobile", "desktop"], month_from="2024-06",
                                  month_to="2025-03")
    want = pdf[pdf.acquisition_channel.isin(channels) & pdf.country.isin(countries)
               & pdf.device_type.isin(["mobile", "desktop"])
               & (pdf.cohort_month >= "2024-06") & (pdf.cohort_month <= "2025-03")]
    assert sel.count() == len(want) > 0
    monthly = segments.segment_monthly_funnel(sel).toPandas()
    assert monthly.total_visitors.sum() == want.groupby("cohort_month").user_id.nunique().sum()
    assert set(monthly.cohort_month) == set(want.cohort_month)
