"""Refund matching, conversion curves, rate drivers and automated accounts, by brute force and by hand."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from funnelry.operators import automation, conversion, refunds

CONVERSIONS = "conversion_id string, user_id string, conversion_date date, conversion_type string, revenue decimal(18,2), plan_name string"


def settle(rows):
    """Refunds settled one at a time against what is left of each purchase, in pence."""
    last = lambda v: (v is None, v if v is not None else "")
    order = lambda r: (last(r[2]), last(r[0]), r[4] or 0, last(r[5]))
    left = defaultdict(list)
    for r in sorted(rows, key=order):
        if r[3] != "refund" and (r[4] or 0) > 0 and r[1] is not None and r[2] is not None:
            left[r[1]].append([r, r[4]])
    out = []
    for r in sorted((r for r in rows if r[3] == "refund" and (r[4] or 0) < 0), key=order):
        owed = -r[4]
        for purchase in left[r[1]] if r[1] is not None and r[2] is not None else []:
            taken = min(owed, purchase[1])
            if taken > 0 and purchase[0][2] <= r[2]:
                out.append((r[1], r[0], r[2], purchase[0][0], purchase[0][2], purchase[0][5], taken))
                purchase[1] -= taken
                owed -= taken
        if owed:
            out.append((r[1], r[0], r[2], None, None, None, owed))
    return out


def test_refunds_match_what_earlier_ones_left(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        refund = rng.random() < 0.45
        day = None if rng.random() < 0.03 else date(2025, 1, 1) + timedelta(rng.randrange(12))
        user = None if rng.random() < 0.03 else f"U{rng.randrange(60)}"
        amount = rng.choice([None, 0, 5, 10, 10, 25, 40])
        kind = "refund" if refund else rng.choice([None, "renewal"])
        rows.append((rng.choice([None, f"C{i}"]), user, day, kind, amount and (-amount if refund else amount), rng.choice([None, "Basic", "Team"])))
    rows += rows[:40]
    found = refunds.match_refunds(spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows], CONVERSIONS)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*r[:6], float(r[6]))) for r in settle(rows))


USERS = "user_id string, acquisition_channel string, country string, device_type string, first_seen_date date"


def day(n):
    return date(2025, 1, 1) + timedelta(n)


def test_conversion_curve_counts_visitors_while_observed(spark):
    seen = [("a", 0), ("b", 0), ("c", 5), ("d", 8), ("late", 11), ("e", 2)]
    users = spark.createDataFrame([(u, "Direct", None, None, day(n)) for u, n in seen] + [("x", None, None, None, day(9)), ("y", "Direct", None, None, None)], USERS)
    bought = [("a", 3, None), ("a", 1, "refund"), ("b", 12, None), ("c", 4, "renewal"), ("e", 5, "upgrade"), ("x", 10, None)]
    made = spark.createDataFrame([(None, u, day(n), kind, None, None) for u, n, kind in bought], CONVERSIONS)
    until = spark.createDataFrame([(day(10),)], "until date")
    found = {(r[0], r[1]): tuple(r)[2:] for r in conversion.conversion_curves(users, made, until).collect()}
    # c bought before the first visit: day 0. d is observed for 2 days, b for 10.
    assert found.keys() == {("Direct", 0), ("Direct", 3), (None, 1)}
    assert found["Direct", 0] == (5, 1, pytest.approx(1 / 5))
    assert found["Direct", 3] == (3, 2, pytest.approx(1 - 4 / 5 * 1 / 3))
    assert found[None, 1] == (1, 1, 1.0)


def test_drivers_add_up_to_the_change(spark):
    rng = random.Random(8)
    rows = [(f"U{i}", rng.choice(["A", "B", None]), rng.choice(["UK", "FR"]), "mobile", date(2025, rng.choice([1, 2, 4]), 3)) for i in range(300)]
    rows.append(("new", "C", "UK", "tv", date(2025, 4, 3)))
    rollup = spark.createDataFrame([(r[0], rng.randrange(2)) for r in rows], "user_id string, conversion_count long")
    found = conversion.conversion_rate_drivers(spark.createDataFrame(rows, USERS), rollup).collect()
    assert {r["cohort_month"] for r in found} == {"2025-02", "2025-04"}
    sums = defaultdict(float)
    for r in found:
        sums[r["cohort_month"], r["dimension"], r["rate_change"]] += r["mix_effect"] + r["rate_effect"]
    assert len(sums) == 6
    for (_, _, change), total in sums.items():
        assert total == pytest.approx(change)


def test_automated_accounts_are_found_by_behaviour(spark):
    start = datetime(2025, 3, 1)
    rows = [(f"m{h}", None, "monitor", start + timedelta(hours=h)) for h in range(20)]
    rows += [(f"b{i}", None, "burst", start + timedelta(seconds=i)) for i in range(100)]
    rows += [(f"p{i}", None, "person", start + timedelta(seconds=i)) for i in range(99)]
    rows += [("e", None, "", start)] * 150 + [("n", None, None, start), ("t", None, "burst", None)]
    events = spark.createDataFrame([(*r, "page_view", None) for r in rows], "event_id string, session_id string, user_id string, event_time timestamp, event_name string, page_name string")
    automated = automation.automated_accounts(events)
    assert {tuple(r) for r in automated.collect()} == {("monitor", 20, 1, 20, 1, 5.41), ("burst", 100, 100, 1, 1, 27.03)}
    people = automation.events_of_people(events, automated)
    assert people.columns == events.columns and people.count() == len(rows) - 120
