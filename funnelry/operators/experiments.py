"""Reading out an A/B test on the funnel stages and on revenue."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelry.functions.numbers import to_pence
from funnelry.session import materialize

#: Normal quantile of a two-sided 95 % interval.
Z_95 = 1.96
OUTCOMES = {"signup": "did_signup", "activation": "did_activate", "conversion": "did_convert"}


def arm_by_last_digit(user_id: Column) -> Column:
    """Arm of a user when ids are dealt by their last digit: odd is treatment, even control, else none."""
    last = F.substring(user_id, -1, 1)
    return F.when(last.isin(*"13579"), "treatment").when(last.isin(*"02468"), "control")


def experiment_readout(base: DataFrame, arm: Column, outcomes: Mapping[str, str] = OUTCOMES) -> DataFrame:
    """Rates of both arms per outcome, their difference, its 95 % interval and a pooled z test.

    ``arm`` is 'control' or 'treatment'; users with neither take no part. A user
    succeeds if the outcome's flag is 1 on any of their rows. Figures that need the
    rate of an empty arm are NULL.
    """
    users = (
        base.select("user_id", arm.alias("arm"), *outcomes.values()).where("arm IS NOT NULL")
        .groupBy("user_id", "arm").agg(*(F.max(c).alias(c) for c in outcomes.values()))
    )

    def total(arm_name: str, value) -> Column:
        return F.coalesce(F.sum(F.when(F.col("arm") == arm_name, value)), F.lit(0)).cast("long")

    totals = users.agg(
        total("control", F.lit(1)).alias("nc"), total("treatment", F.lit(1)).alias("nt"),
        F.array(*(
            F.struct(F.lit(name).alias("outcome"), total("control", F.col(c)).alias("sc"), total("treatment", F.col(c)).alias("st"))
            for name, c in outcomes.items()
        )).alias("o"),
    ).select("nc", "nt", F.inline("o"))
    nc, nt, pc, pt, p, diff = (F.col(c) for c in ("nc", "nt", "pc", "pt", "p", "difference"))
    rates = totals.select(
        "*", F.try_divide("sc", "nc").alias("pc"), F.try_divide("st", "nt").alias("pt"),
        F.try_divide(F.col("sc") + F.col("st"), nc + nt).alias("p"),
    ).withColumn("difference", pt - pc)
    margin = Z_95 * F.sqrt(F.try_divide(pc * (1 - pc), nc) + F.try_divide(pt * (1 - pt), nt))
    error = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1), nc) + F.try_divide(F.lit(1), nt)))
    z = F.try_divide(diff, error)
    return rates.select(
        "outcome", nc.alias("control_users"), nt.alias("treatment_users"), pc.alias("control_rate"), pt.alias("treatment_rate"),
        "difference", (diff - margin).alias("ci_low"), (diff + margin).alias("ci_high"), z.alias("z_score"),
        F.coalesce(F.abs(z) > Z_95, F.lit(False)).alias("significant"),
        F.try_divide((nt - nc).cast("double"), F.sqrt(nt + nc)).alias("sample_ratio_z"),
    )


#: Times the test is repeated on resampled users: puts the interval's ends within 1 % of their ranks.
RESAMPLES = 4000


def _resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per arm and resample, how often its users were drawn and what they paid together."""
    arms: dict[str, np.ndarray] = {}
    for batch in batches:
        for arm, pence, users, seed in zip(*(column.to_pylist() for column in batch.columns)):
            # Each of n users is drawn Poisson(1) times, so together they are drawn Poisson(n) times.
            drawn = np.random.default_rng(seed % 2**64).poisson(users, RESAMPLES).astype(float)
            # Whole pence in doubles add up exactly, so the order of rows doesn't matter.
            arms[arm] = arms.get(arm, np.zeros((2, RESAMPLES))) + [drawn, drawn * pence]
    for arm, (drawn, paid) in arms.items():
        yield pa.RecordBatch.from_pydict({"arm": [arm] * RESAMPLES, "resample": np.arange(RESAMPLES), "drawn": drawn, "paid": paid})


def experiment_revenue_readout(base: DataFrame, arm: Column) -> DataFrame:
    """Revenue per user of both arms, their difference and its 95 % interval, in one row.

    The interval comes from a Poisson bootstrap, which holds for a few large buyers among
    many who pay nothing. Users who paid the same are drawn together, so its cost depends on
    the number of different amounts. Draws are seeded by arm and amount: the same input gives
    the same interval. A user's revenue is the highest on their rows. An empty arm makes its
    mean, the difference and the interval NULL.
    """
    users = (
        base.select("user_id", arm.alias("arm"), to_pence(F.coalesce("total_revenue", F.lit(0))).alias("pence"))
        .where("arm IS NOT NULL").groupBy("user_id", "arm").agg(F.max("pence").alias("pence"))
    )
    amounts = materialize(users.groupBy("arm", "pence").agg(F.count("*").alias("users")))

    def of(arm_name: str, value: str) -> Column:
        return F.sum(F.when(F.col("arm") == arm_name, F.col(value)))

    def mean(arm_name: str, paid: str, drawn: str) -> Column:
        return F.try_divide(of(arm_name, paid), of(arm_name, drawn)) / 100

    draws = amounts.select("*", F.xxhash64("arm", "pence").alias("seed")).mapInArrow(
        _resampled, "arm string, resample long, drawn double, paid double"
    )
    differences = draws.groupBy("resample").agg((mean("treatment", "paid", "drawn") - mean("control", "paid", "drawn")).alias("d"))
    interval = differences.agg(F.percentile("d", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    paid = amounts.withColumn("paid", F.col("pence").cast("double") * F.col("users"))
    control, treatment = mean("control", "paid", "users"), mean("treatment", "paid", "users")
    return paid.agg(
        *(F.coalesce(of(a, "users"), F.lit(0)).cast("long").alias(f"{a}_users") for a in ("control", "treatment")),
        control.alias("control_revenue_per_user"), treatment.alias("treatment_revenue_per_user"), (treatment - control).alias("difference"),
    ).crossJoin(F.broadcast(interval)).select("*", F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high")).drop("ci")
