"""Queries whose result is a model or an estimate: held-out quality and error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from conftest import data_dir
from funnelry import queries
from funnelry.operators import attribution
from funnelry.plans.layers import Layers


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Area under the ROC curve (Mann-Whitney, ties counted half)."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_model_beats_baseline_on_holdout(spark):
    src = data_dir("sf0.01")
    probs = queries.conversion_propensity_model(spark, src).toPandas()
    base = queries.user_funnel_base(spark, src).select("user_id", "did_convert").toPandas()
    assert len(probs) == len(base)
    assert probs["conversion_probability"].between(0, 1).all()
    assert set(probs["split"]) == {"train", "holdout"}
    held = probs["user_id"].str[-1:].isin(["0", "1"])
    assert (probs.loc[held, "split"] == "holdout").all()
    # Rows of one user id share features here, so joining by position via sorting is exact.
    merged = pd.concat(
        [probs.sort_values(["user_id", "conversion_probability"]).reset_index(drop=True),
         base.sort_values(["user_id", "did_convert"]).reset_index(drop=True)[["did_convert"]]],
        axis=1,
    )
    hold = merged[merged["split"] == "holdout"]
    train = merged[merged["split"] == "train"]
    y = hold["did_convert"].to_numpy()
    p = hold["conversion_probability"].clip(1e-12, 1 - 1e-12).to_numpy()
    assert _auc(y, p) >= 0.75
    rate = train["did_convert"].mean()
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * math.log(rate) + (1 - y) * math.log(1 - rate))
    assert model_loss < base_loss


def test_propensity_is_deterministic(spark):
    src = data_dir("sf0.001")
    a = queries.conversion_propensity_model(spark, src).toPandas().sort_values("user_id")
    b = queries.conversion_propensity_model(spark, src).toPandas().sort_values("user_id")
    assert np.allclose(a["conversion_probability"].to_numpy(), b["conversion_probability"].to_numpy())


def test_lead_scoring_population_and_ranks(spark):
    src = data_dir("sf0.01")
    leads = queries.lead_scoring(spark, src).toPandas()
    base = queries.user_funnel_base(spark, src).toPandas()
    flags = base.groupby("user_id").agg(s=("did_signup", "max"), c=("did_convert", "max"),
                                        a=("did_activate", "max"))
    expected = set(flags[(flags.s == 1) & (flags.c == 0)].index)
    assert set(leads["user_id"]) == expected
    assert sorted(leads["rank"]) == list(range(1, len(leads) + 1))
    ordered = leads.sort_values(["score", "user_id"], ascending=[False, True])
    assert list(ordered["rank"]) == list(range(1, len(leads) + 1))
    act = leads.join(flags["a"], on="user_id")
    assert act[act.a == 1]["score"].mean() > act[act.a == 0]["score"].mean()


def test_session_duration_quantiles_within_one_percent(spark):
    src = data_dir("sf0.01")
    got = queries.approx_session_duration_quantiles(spark, src).toPandas()
    s = Layers.from_feeds(spark, src).stg_sessions.toPandas()
    s = s[s.session_start.notna() & s.session_end.notna() & (s.session_end >= s.session_start)]
    s = s.assign(d=(s.session_end - s.session_start).dt.total_seconds().astype("int64"))
    for _, row in got.iterrows():
        grp = s[s.traffic_source.isna()] if row.traffic_source is None else \
            s[s.traffic_source == row.traffic_source]
        d = np.sort(grp["d"].to_numpy())
        n = len(d)
        assert row.sessions == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            exact_rank = math.ceil(q * n)
            value = row[col]
            assert value in set(d)
            lo = np.searchsorted(d, value, side="left") + 1
            hi = np.searchsorted(d, value, side="right")
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
        assert row.p50_seconds <= row.p90_seconds <= row.p99_seconds


def _brute_force_markov(paths: list[list[str]]) -> dict[str, float]:
    """Removal effects by direct simulation-free linear algebra over explicit paths."""
    counts: dict[tuple[str, str], int] = {}
    for path in paths:
        for a, b in zip(path, path[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    sources = sorted({a for a, _ in counts} - {"start"})
    states = ["start", *sources]
    idx = {s: i for i, s in enumerate(states)}

    def prob(removed):
        k = len(states)
        q = np.zeros((k, k))
        r = np.zeros(k)
        tot = np.zeros(k)
        for (a, b), n in counts.items():
            if a == removed:
                continue
            tot[idx[a]] += n
            if b == "conversion":
                r[idx[a]] += n
            elif b != "null":
                q[idx[a], idx[b]] += n
        tot[tot == 0] = 1
        x = np.linalg.solve(np.eye(k) - q / tot[:, None], r / tot)
        return x[0]

    base = prob(None)
    return {s: 1 - prob(s) / base for s in sources}


def test_markov_attribution_matches_brute_force(spark):
    # Made-up session paths for the test: three users, two buy.
    sessions = spark.createDataFrame(
        [
            ("s1", "u1", "2024-01-01 10:00:00", "Email"),
            ("s2", "u1", "2024-01-02 10:00:00", "Direct"),
            ("s3", "u1", "2024-01-09 10:00:00", "Email"),
            ("s4", "u2", "2024-01-03 10:00:00", "Direct"),
            ("s5", "u3", "2024-01-04 10:00:00", "Email"),
            ("s6", "u3", "2024-01-05 10:00:00", "Email"),
        ],
        "session_id string, user_id string, session_start string, traffic_source string",
    ).selectExpr("session_id", "user_id", "cast(session_start as timestamp) as session_start",
                 "traffic_source")
    conversions = spark.createDataFrame(
        [("u1", "2024-01-02", "subscription_purchase"), ("u2", "2024-01-03", "renewal")],
        "user_id string, conversion_date string, conversion_type string",
    ).selectExpr("user_id", "cast(conversion_date as date) as conversion_date", "conversion_type")
    got = {r.traffic_source: r for r in
           attribution.markov_channel_attribution(conversions, sessions).collect()}
    paths = [
        ["start", "Email", "Direct", "conversion"],
        ["start", "Direct", "conversion"],
        ["start", "Email", "Email", "null"],
    ]
    want = _brute_force_markov(paths)
    assert set(got) == set(want)
    # Worked out by hand for these three paths.
    assert {s: round(r.removal_effect, 9) for s, r in got.items()} == {"Email": 0.5, "Direct": 1.0}
    assert {s: round(3 * r.attributed_conversions, 9) for s, r in got.items()} == {"Email": 2.0, "Direct": 4.0}
    total = sum(want.values())
    for s, eff in want.items():
        assert abs(got[s].removal_effect - eff) < 1e-9
        assert abs(got[s].attributed_conversions - 2 * eff / total) < 1e-9
