"""How many new users a channel's advertising brings, with lasting effect and diminishing returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.functions.numbers import to_pence

MOST_CARRY_OVER = 0.95
RESPONSE_SCHEMA = (
    "acquisition_channel string, base double, trend double, effect double, carry_over double, half_saturation double, "
    "squared_error double, mean_daily_spend double, users_per_extra_pound double"
)


def _carried(spend: np.ndarray, carry_over: float) -> np.ndarray:
    """Effective spend per day: the day's own plus what is left of the day before."""
    carried, days, kept = spend.copy(), 1, carry_over
    # Each step adds as many earlier days as all steps before it covered.
    while days < len(spend) and kept > 0:
        carried[days:] = carried[days:] + kept * carried[:-days]
        days, kept = 2 * days, kept * kept
    return carried


def _fit(spend: np.ndarray, users: np.ndarray) -> tuple[float, ...]:
    """base, trend, effect, carry-over, half saturation and squared error of the closest curve.

    For a given carry-over and half saturation the rest is a linear fit, so only
    these two are searched: on a grid, then in ever smaller grids around its best valleys.
    """
    days = np.arange(len(spend), dtype=float)
    # An orthonormal basis of base and trend; what it explains is taken out of both sides.
    basis = np.linalg.qr(np.column_stack([np.ones_like(days), days]))[0] if len(days) > 1 else np.ones((1, 1))
    rest = users - basis @ (basis.T @ users)
    level = float(rest @ rest)

    def errors(carry_overs: np.ndarray, halves: np.ndarray) -> np.ndarray:
        found = np.empty((len(carry_overs), len(halves)))
        for i, carry_over in enumerate(carry_overs):
            carried = _carried(spend, carry_over)
            for j, half in enumerate(halves):
                curve = carried / (carried + half)
                left = curve - basis @ (basis.T @ curve)
                size, shared = left @ left, left @ rest
                # A curve that base and trend explain already, or a negative effect, adds nothing.
                found[i, j] = level - shared * shared / size if shared > 0 and size > 1e-18 * (curve @ curve) else level
        return found

    scale = spend[spend > 0].mean() if (spend > 0).any() else 1.0
    carry_overs = np.concatenate([[0.0, 1e-4, 1e-3], np.linspace(0.01, MOST_CARRY_OVER, 48)])
    # With a tiny half saturation any spend works in full until it has faded away, days later.
    logs = np.log(scale) + np.concatenate([-np.geomspace(600, 18.5, 100), np.linspace(-18, 12, 61)])
    grid = errors(carry_overs, np.exp(logs))
    around = np.pad(grid, 1, constant_values=np.inf)
    lowest = np.min([around[i : i + grid.shape[0], j : j + grid.shape[1]] for i in range(3) for j in range(3)], axis=0)
    valleys = sorted(zip(*np.nonzero(grid == lowest)), key=lambda at: grid[at])[:6]
    best = (level, 0.0, np.log(scale))  # without any effect
    for i, j in valleys:
        at, width = (grid[i, j], carry_overs[i], logs[j]), np.array([0.02, logs[j] - logs[j - 1] if j else 1.0])
        while width[0] > 1e-9:
            near = np.unique(np.clip(at[1] + width[0] * np.linspace(-1, 1, 5), 0, MOST_CARRY_OVER))
            halves = np.clip(at[2] + width[1] * np.linspace(-1, 1, 5), -690, 690)
            found = errors(near, np.exp(halves))
            a, b = np.unravel_index(found.argmin(), found.shape)
            # Move on with the same width only while that leads clearly downwards: some valleys never end.
            if found[a, b] > at[0] - 1e-6 * at[0] - 1e-6:
                width = width / 2
            if found[a, b] < at[0]:
                at = (found[a, b], near[a], halves[b])
        best = min(best, at, key=lambda found: found[0])
    carry_over, half = float(best[1]), float(np.exp(best[2]))
    carried = _carried(spend, carry_over)
    curve = carried / (carried + half)
    left = curve - basis @ (basis.T @ curve)
    size, shared = left @ left, left @ rest
    effect = float(shared / size) if shared > 0 and size > 1e-18 * (curve @ curve) else 0.0
    trend, base = np.polyfit(days, users - effect * curve, 1) if len(days) > 1 else (0.0, float(users[0] - effect * curve[0]))
    wrong = users - (base + trend * days + effect * curve)
    return float(base), float(trend), effect, carry_over, half, float(wrong @ wrong)


def _channel_response(days: pd.DataFrame) -> pd.DataFrame:
    first = days["day"].min()
    spend, users = np.zeros((2, days["day"].max() - first + 1))
    np.add.at(spend, days["day"] - first, days["pence"].clip(lower=0) / 100.0)
    np.add.at(users, days["day"] - first, days["users"])
    base, trend, effect, carry_over, half, error = _fit(spend, users)
    mean = float(spend.mean())
    extra = effect * half / ((1 - carry_over) * (mean / (1 - carry_over) + half) ** 2)
    row = (days["acquisition_channel"].iloc[0], base, trend, effect, carry_over, half, error, mean, extra)
    return pd.DataFrame([row], columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])


def channel_spend_response(stg_users: DataFrame, stg_spend: DataFrame) -> DataFrame:
    """Fits new users a day = base + trend * day + effect * a / (a + half_saturation) per channel.

    ``a`` is the day's spend plus ``carry_over`` times the ``a`` of the day before. A channel
    is fitted from its first to its last day with a line of spend; channels without one are left
    out. ``users_per_extra_pound`` are the daily users that one more pound a day would bring.
    Both sides are reduced to days first, so a channel's task holds one row per calendar day.
    """
    day = F.unix_date
    spend = (
        stg_spend.where("acquisition_channel IS NOT NULL AND spend_date IS NOT NULL")
        .groupBy("acquisition_channel", day("spend_date").alias("day")).agg(F.coalesce(F.sum(to_pence(F.col("spend"))), F.lit(0)).alias("pence"))
    )
    spans = spend.groupBy("acquisition_channel").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    users = (
        stg_users.where("first_seen_date IS NOT NULL")
        .groupBy("acquisition_channel", day("first_seen_date").alias("day")).agg(F.count_distinct("user_id").alias("users"))
        .join(spans, "acquisition_channel").where("day BETWEEN first AND last").drop("first", "last")
    )
    days = spend.withColumn("users", F.lit(0).cast("long")).unionByName(users.withColumn("pence", F.lit(0).cast("long")))
    return days.groupBy("acquisition_channel").applyInPandas(_channel_response, RESPONSE_SCHEMA)
