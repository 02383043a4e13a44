"""Spend response, revenue tests, purchase forecasts, restated funnels and the active-user rollup.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from funnelry.operators import active_users, experiments, forecasts, restatements, spend_response
from funnelry.plans import incremental
from funnelry.plans.layers import Layers
from funnelry.sources import feeds
from funnelry.sources.warehouse import Warehouse

START = date(2025, 1, 1)
USERS = "user_id string, first_seen_date date, acquisition_channel string"
SPEND = "spend_date date, acquisition_channel string, spend decimal(18,2)"


def test_spend_response_recovers_the_planted_curve(spark):
    rng = np.random.default_rng(3)
    spend = np.round(rng.gamma(2, 60, 300) * (rng.random(300) < 0.7), 2)
    spend[[0, -1]] = 100
    carried, left = [], 0.0
    for x in spend:
        carried.append(left := x + 0.5 * left)
    carried = np.array(carried)
    new = np.round(4 + 60 * carried / (carried + 250)).astype(int)
    users = [(f"U{t}-{i}", START + timedelta(t), "Ads") for t, n in enumerate(new) for i in range(n)]
    users += [("early", START - timedelta(1), "Ads"), ("none", None, "Ads"), ("free", START, None)]
    lines = [(START + timedelta(t), "Ads", Decimal(str(x))) for t, x in enumerate(spend)]
    # Credits outweigh the day's cost; a channel of one day without users; lines without a day or channel.
    lines += [(START, "Idle", Decimal(5)), (START, "Idle", Decimal(-9)), (None, "Ads", Decimal(7)), (START, None, Decimal(7)), (None, "Never", None)]
    found = {r[0]: r for r in spend_response.channel_spend_response(
        spark.createDataFrame(users + users[:50], USERS), spark.createDataFrame(lines, SPEND)
    ).collect()}
    assert found.keys() == {"Ads", "Idle"}
    ads = found["Ads"]
    # Rounding to whole users leaves an error that the planted curve has too.
    assert ads["squared_error"] <= ((new - 4 - 60 * carried / (carried + 250)) ** 2).sum()
    assert ads["carry_over"] == pytest.approx(0.5, abs=0.03) and ads["half_saturation"] == pytest.approx(250, rel=0.1)
    m = spend.mean() / (1 - ads["carry_over"])
    more = lambda pound: ads["effect"] * (m + pound) / (m + pound + ads["half_saturation"])
    assert ads["mean_daily_spend"] == pytest.approx(spend.mean())
    assert ads["users_per_extra_pound"] == pytest.approx((more(1e-3) - more(0)) / 1e-3 / (1 - ads["carry_over"]), rel=1e-3)
    assert (found["Idle"]["effect"], found["Idle"]["squared_error"], found["Idle"]["mean_daily_spend"]) == (0, 0, 0)


def test_revenue_interval_matches_plain_resampling(spark):
    rng = np.random.default_rng(5)
    paid = {f"U{i}": float(rng.choice([0, 0, 0, 0, 10, 25, 900], p=[0.2, 0.2, 0.2, 0.2, 0.1, 0.08, 0.02])) for i in range(600)}
    rows = [*paid.items(), ("U7", 0.0), ("Ux", 1e6), ("", 5.0)]
    base = spark.createDataFrame(rows, "user_id string, total_revenue double")
    arm = experiments.arm_by_last_digit(F.col("user_id"))
    got = experiments.experiment_revenue_readout(base, arm).collect()
    assert got == experiments.experiment_revenue_readout(base.repartition(7).orderBy("total_revenue"), arm).collect()
    control, treatment = (np.array([v for u, v in paid.items() if int(u[-1]) % 2 == odd]) for odd in (0, 1))
    row = got[0]
    assert row[:2] == (300, 300) and row[2:5] == pytest.approx((control.mean(), treatment.mean(), treatment.mean() - control.mean()))
    draw = lambda v: (w := rng.poisson(1, (20000, len(v)))) @ v / w.sum(axis=1)
    low, high = np.percentile(draw(treatment) - draw(control), [[1, 4], [96, 99]])
    assert low[0] < row["ci_low"] < low[1] and high[0] < row["ci_high"] < high[1]
    assert experiments.experiment_revenue_readout(base.where("user_id IN ('U1', 'U3')"), arm).first()[:3] == (0, 2, None)
    assert tuple(experiments.experiment_revenue_readout(base.limit(0), arm).first()) == (0, 0, None, None, None, None, None)


def test_forecast_knows_only_the_past_and_beats_the_average(spark):
    rng = random.Random(4)
    until = START + timedelta(500)
    rows = []
    for u in range(900):
        bought = START + timedelta(rng.randrange(500))
        keeps = 0.9 if rng.random() < 0.4 else 0.05
        while bought <= until + timedelta(40):
            rows.append((f"U{u}", bought, rng.choice([None, "renewal"])))
            if rng.random() > keeps:
                break
            bought += timedelta(30)
    rows += [("R", START, "refund"), (None, START, None), ("N", None, None)]
    schema = "user_id string, conversion_date date, conversion_type string"
    last = spark.createDataFrame([(until,)], "until date")
    run = lambda rows: {r[0]: r for r in forecasts.repeat_purchase_forecast(spark.createDataFrame(rows, schema), last).collect()}
    found = run(rows)
    days = defaultdict(list)
    for u, d, kind in rows:
        if u and d and kind != "refund" and d <= until:
            days[u].append(d)
    cutoff, before = until - timedelta(90), until - timedelta(180)
    buyers, actual = defaultdict(int), defaultdict(int)
    for bought in days.values():
        month = min(bought).strftime("%Y-%m")
        buyers[month] += min(bought) <= cutoff
        actual[month] += sum(d > cutoff for d in bought) if min(bought) <= cutoff else 0
    assert {m: (r["buyers"], r["actual_purchases"]) for m, r in found.items()} == {m: (buyers[m], actual[m]) for m in buyers}
    known = [b for b in days.values() if min(b) <= before]
    average = sum(before < d <= cutoff for b in known for d in b) / len(known)
    error = sum(abs(r["expected_purchases"] - r["actual_purchases"]) for r in found.values())
    assert error < 0.7 * sum(abs(buyers[m] * average - actual[m]) for m in buyers)
    assert all(r["expected_purchases"] == 0 for r in found.values() if r["buyers"] == 0)
    # What happened after the cutoff doesn't change what was expected then.
    past = run([r for r in rows if r[1] is None or r[1] <= cutoff])
    assert all(r["expected_purchases"] == pytest.approx(found[m]["expected_purchases"]) for m, r in past.items())
    assert run(rows[-3:]) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_funnels_equal_the_funnel_built_at_that_time(spark, folder):
    delivered = feeds.read_feeds(spark, data_dir(folder), incremental.FUNNEL_FEEDS)
    found = defaultdict(dict)
    for r in restatements.funnel_restatements(delivered).collect():
        found[r["as_of_month"]][r["funnel_month"]] = r
    months = sorted(found)
    for i in sorted({0, len(months) // 2, len(months) - 1}):
        then = {n: feeds.load_latest(d.where(F.date_format("received_at", "yyyy-MM") <= months[i]), feeds.FEEDS[n]) for n, d in delivered.items()}
        funnel = {r["funnel_month"]: tuple(r)[1:6] for r in Layers(then).fct_funnel_monthly.collect()}
        assert {m: tuple(r)[2:7] for m, r in found[months[i]].items()} == funnel
        for m, r in found[months[i]].items():
            earlier = found[months[i - 1]].get(m) if i else None
            changes = (None,) * 5 if earlier is None else tuple(a - b for a, b in zip(r[2:7], earlier[2:7]))
            assert tuple(r)[7:] == (changes if earlier is None else pytest.approx(changes, abs=0.001))


def test_active_users_come_from_a_rollup_that_grows(spark, scratch):
    rng = random.Random(6)
    people = [(f"U{i}", rng.choice(["UK", "FR", None]), rng.choice(["mobile", "desktop"])) for i in range(250)]
    users = spark.createDataFrame(
        [(u, "2025-01-01", "", "", "Direct", c, d, datetime(2025, 1, 1)) for u, c, d in people], feeds.USERS.schema
    )
    at = [datetime(2025, 3, 1) + timedelta(days=rng.choice([0, 1, 2, 9, 10, 40]), minutes=rng.randrange(1440)) for _ in range(900)]
    rows = [(f"E{i}", None, rng.choice([*(p[0] for p in people), "unknown", None]), str(t), "page_view", None, t) for i, t in enumerate(at)]
    rows.append(("late", None, "U0", "2025-03-02 10:00:00", "page_view", None, datetime(2025, 5, 1)))
    rows.append(("odd", None, "U0", "soon", "page_view", None, datetime(2025, 5, 1)))
    wh = Warehouse(spark, f"{scratch}/active-users")
    for until in (datetime(2025, 3, 3), datetime(2025, 3, 3), datetime(2025, 6, 1)):
        events = spark.createDataFrame([r for r in rows if r[6] < until] * 2, feeds.EVENTS.schema)
        rollup = incremental.refresh_active_users({"raw_events": events, "raw_users": users}, wh)
        stored = rollup.count()
    assert incremental.refresh_active_users({"raw_events": events, "raw_users": users}, wh).count() == stored

    country, device = {p[0]: p[1] for p in people}, {p[0]: p[2] for p in people}
    seen = defaultdict(set)
    for r in rows:
        if r[2] and r[3] != "soon":
            for group in (("all", ""), ("country", country.get(r[2])), ("device_type", device.get(r[2]))):
                seen[group].add((date.fromisoformat(r[3][:10]), r[2]))
    want = {}
    for day in {d for d, _ in seen["all", ""]}:
        for group, visits in seen.items():
            counts = [len({u for d, u in visits if timedelta(0) <= day - d < timedelta(n)}) for n in (1, 7, 28)]
            if counts[-1]:
                want[day, *group] = counts
    found = {tuple(r)[:3]: list(r)[3:] for r in active_users.active_users(rollup).collect()}
    assert found.keys() == want.keys()
    for key, counts in want.items():
        assert found[key] == pytest.approx(counts, rel=0.1) and [c > 0 for c in found[key]] == [c > 0 for c in counts]
