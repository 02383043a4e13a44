"""Hand-worked results for acquisition cost, revenue movement, experiments and identities.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from conftest import spark_rows
from test_edge_cases import _by, _layers, _user

from funnelry import queries
from funnelry.operators import acquisition, experiments, identities, purchases, quality
from funnelry.operators.staging import stg_channel_spend
from funnelry.plans import jobs
from funnelry.sources.feeds import FeedError
from funnelry.sources.warehouse import Warehouse


def _spend(spark, *rows):
    raw = spark.createDataFrame(
        [(f"L{i}", *r) for i, r in enumerate(rows)],
        "spend_id string, spend_date string, acquisition_channel string, campaign string, spend double",
    )
    return stg_channel_spend(raw)


def _buy(i, user, day, amount, kind="renewal"):
    return (f"C{i}", user, day, kind, amount, "Basic")


def test_campaigns_are_read_from_links_and_keep_unnamed_spend(spark):
    pages = ["/a?utm_campaign=May Sale&x=1", "/a?x=1&utm_campaign=May Sale#top", "/a?my_utm_campaign=no", "/a?utm_campaign=&y=2", None]
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-01", "2024-01-02"), _user("B", "2024-01-01")],
        sessions=[(f"S{i}", "AAB"[i % 3], "", "", "Email", p, "mobile") for i, p in enumerate(pages)],
        conversions=[_buy(1, "A", "2024-01-03", 5.0)],
    )
    spend = _spend(spark, ("2024-01-01", "Email", " May Sale ", 10.0), ("2024-01-01", "Email", " ", 1.0), (None, None, "Idle", None))
    got = _by(acquisition.campaign_performance(lay.stg_sessions, lay.stg_users, lay.rollup, spend), "campaign")
    assert list(got["May Sale"].values())[1:] == [2, 1, 1, 1, 10.0, 5.0, 10.0]
    assert list(got[None].values())[1:] == [3, 2, 1, 1, 1.0, 0.33, 1.0]
    assert list(got["Idle"].values())[1:] == [0, 0, 0, 0, 0.0, None, None]


def test_payback_waits_for_the_month_that_covers_the_spend(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-10", channel="Email"), _user("B", "", channel=None)],
        conversions=[_buy(1, "A", "2023-12-01", 4.0), _buy(2, "A", "2024-03-01", 6.0), _buy(3, "A", "2024-04-01", -5.0), _buy(4, "B", "2024-01-01", 3.0)],
    )
    spend = _spend(spark, ("2024-01-31", "Email", None, 10.0), ("2024-02-01", "Podcast", None, 7.0), ("soon", None, None, 1.0))
    rows = acquisition.channel_acquisition_payback(lay.stg_users, lay.stg_conversions, lay.fct_conversion_cohorts, spend)
    got = {r[:2]: r[2:] for r in spark_rows(rows)}
    assert got == {
        ("2024-01", "Email"): (10.0, 1, 0, 1, None, 10.0, 5.0, 2),
        ("2024-02", "Podcast"): (7.0, 0, 0, 0, None, None, 0.0, None),
        (None, None): (1.0, 1, 0, 1, None, 1.0, 3.0, None),
    }


def test_revenue_movement_explains_every_month(spark):
    lay = _layers(spark, conversions=[
        _buy(1, "A", "2024-01-01", 10.0), _buy(2, "A", "2024-02-01", 15.0), _buy(3, "A", "2024-05-01", 5.0),
        _buy(4, "B", "2024-01-01", 8.0), _buy(5, "B", "2024-02-01", 6.0), _buy(6, "B", "2024-03-01", 1.0), _buy(7, "B", "2024-03-02", -1.0, "refund"),
    ])
    assert sorted(spark_rows(purchases.monthly_revenue_movement(lay.stg_conversions))) == [
        # month, opening, new, returning, expansion, contraction, lost, closing, lost users
        ("2024-01", 0.0, 18.0, 0.0, 0.0, 0.0, 0.0, 18.0, 0),
        ("2024-02", 18.0, 0.0, 0.0, 5.0, 2.0, 0.0, 21.0, 0),
        ("2024-03", 21.0, 0.0, 0.0, 0.0, 0.0, 21.0, 0.0, 2),
        ("2024-04", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0),
        ("2024-05", 0.0, 0.0, 5.0, 0.0, 0.0, 0.0, 5.0, 0),
    ]
    assert purchases.monthly_revenue_movement(_layers(spark).stg_conversions).count() == 0


def test_experiment_readout(spark):
    users = [_user(f"c{i}0", "2024-01-01", "2024-01-02" if i < 2 else "") for i in range(10)]
    users += [_user(f"t{i}1", "2024-01-01", "2024-01-02" if i < 8 else "") for i in range(10)]
    base = _layers(spark, users=[*users, _user("x", "2024-01-01", "2024-01-02")]).user_funnel_base
    arm = experiments.arm_by_last_digit(base["user_id"])
    got = _by(experiments.experiment_readout(base, arm), "outcome")
    signup = got["signup"]
    assert (signup["control_users"], signup["treatment_users"], signup["sample_ratio_z"]) == (10, 10, 0.0)
    assert signup["difference"] == pytest.approx(0.6)
    assert signup["ci_low"] == pytest.approx(0.6 - 1.96 * math.sqrt(0.032))
    assert signup["z_score"] == pytest.approx(0.6 / math.sqrt(0.05)) and signup["significant"]
    assert got["conversion"]["z_score"] is None and not got["conversion"]["significant"]
    one_arm = _by(experiments.experiment_readout(base.where("user_id LIKE 'c%'"), arm), "outcome")["signup"]
    assert one_arm["treatment_rate"] is None and one_arm["ci_low"] is None and one_arm["sample_ratio_z"] < 0


def test_stage_sources_are_compared_per_user(spark):
    lay = _layers(
        spark,
        users=[_user("A", "2024-01-01", "2024-01-02", "2024-01-03"), _user("A", "2024-01-01"), _user("B", "2024-01-01")],
        signups=[("S1", "A", "", "email", "failed"), ("S2", "B", "", "email", "failed")],
        conversions=[_buy(1, "Z", "", None)],
        events=[("E1", "S", "A", "", " Signup_Completed ", "p"), ("E2", "S", "Z", "", "purchase_completed", "p"), ("E3", "S", "B", "", "page_view", "p")],
    )
    got = spark_rows(quality.stage_source_agreement(lay.stg_users, lay.stg_signups, lay.stg_conversions, lay.stg_events))
    assert set(got) == {
        ("signup", True, True, True, 1), ("signup", False, True, False, 1),
        ("activation", True, None, False, 1), ("purchase", None, True, True, 1),
    }


def test_ids_that_share_sessions_are_one_person(spark):
    lay = _layers(
        spark,
        users=[_user(u, "2024-01-01") for u in ("a", "e", "", None)],
        sessions=[(s, u, "", "", "", "", "") for s, u in (("1", "d"), ("2", "c"), ("3", "b"), ("", "e"), ("9", None))],
        events=[(f"E{i}", s, u, "", "", "") for i, (s, u) in enumerate((("1", "c"), ("2", "b"), ("3", "a"), ("", "f"), (None, "g"), (None, "h")))],
    )
    got = spark_rows(identities.stitch_user_identities(lay.stg_users, lay.stg_sessions, lay.stg_events))
    assert sorted(got) == [(u, "a", 4) for u in "abcd"] + [(u, u, 1) for u in "efgh"]


def test_warehouse_from_csv_keeps_values_and_refuses_missing_columns(spark, tmp_path):
    files = {
        "raw_users": ["user_id,first_seen_date,signup_date,activation_date,acquisition_channel,country,device_type,received_at\n"
                      '007,2024-01-01,,,"a ""b"", \\c\nd"," NA ",mobile,2024-01-01 00:00:00\n',
                      "received_at,device_type,country,acquisition_channel,activation_date,signup_date,first_seen_date,user_id\n"
                      '2024-01-01 00:00:00,mobile,NA,"",,,2024-01-01,7\n'],
        "raw_sessions": ["session_id,user_id,session_start,session_end,traffic_source,landing_page,device_type,received_at\n"],
        "raw_events": ["event_id,session_id,user_id,event_time,event_name,page_name,received_at\n"],
        "raw_signups": ["signup_id,user_id,signup_date,signup_method,signup_status,received_at\n"],
        "raw_conversions": ["conversion_id,user_id,conversion_date,conversion_type,revenue,plan_name,received_at\n"
                            "C1,7,2024-01-01,renewal,1.10,Pro,2024-01-01 00:00:00\n"],
    }
    for name, parts in files.items():
        (tmp_path / f"{name}.csv").mkdir()
        for i, text in enumerate(parts):
            (tmp_path / f"{name}.csv" / f"{i}.csv").write_text(text)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = {r[:2]: r[2:] for r in spark_rows(jobs.build_warehouse_from_csv(spark, str(tmp_path), wh))}
    assert len(got) == 8 + 8 + 7 + 6 + 7
    assert got["raw_users", "user_id"] == (2, 2, 2, 4)
    assert got["raw_users", "acquisition_channel"] == (2, 1, 1, len('a "b", \\c\nd'))
    assert got["raw_users", "country"] == (2, 2, 2, 6)
    assert got["raw_conversions", "revenue"] == (1, 1, 1, None)
    assert got["raw_events", "page_name"] == (0, 0, 0, 0)
    (tmp_path / "raw_signups.csv" / "0.csv").write_text("signup_id,user_id\n")
    with pytest.raises(FeedError):
        jobs.build_warehouse_from_csv(spark, str(tmp_path), wh)
    assert Warehouse(spark, wh.root).read("mart", "dim_user").count() == 2
