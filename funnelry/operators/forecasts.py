"""Forecasts of repeat purchases from how recently and how often buyers bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_text
from funnelry.session import materialize

#: Buyers are alike if their last purchase lies in the same span of so many days ...
RECENCY_DAYS = 10
#: ... all beyond this many spans together, and they bought equally often up to this number.
MOST_SPANS, MOST_PURCHASES = 18, 5
#: An estimate from few buyers leans on the wider group as if that added so many of its own.
PRIOR_BUYERS = 20.0


def repeat_purchase_forecast(stg_conversions: DataFrame, until: DataFrame, days: int = 90) -> DataFrame:
    """Purchases that the buyers of each cohort are expected to make in the next ``days`` days.

    Buyers with the same recency and frequency are expected to do what such buyers did
    in the ``days`` days before. ``expected_purchases`` forecasts the last ``days`` days up to
    ``until`` (one row, one date) from what was known before them, to compare with
    ``actual_purchases``; ``next_purchases`` forecasts those that follow. A cohort is the
    month of a user's first purchase. Refunds and rows without a user or date are left out.
    """
    day = F.col("conversion_date")
    bought = (
        stg_conversions.where("user_id IS NOT NULL AND NOT (conversion_type <=> 'refund')")
        .withColumn("until", until.scalar()).where(day <= F.col("until"))
    )

    def known(periods: int) -> Column:
        return day <= F.date_sub(F.col("until"), days * periods)

    users = bought.groupBy("user_id", "until").agg(
        F.min(day).alias("first"),
        *(F.count_if(known(p)).alias(f"n{p}") for p in range(3)),
        *(F.max(F.when(known(p), day)).alias(f"last{p}") for p in range(3)),
    )
    # What was known of a user at three times, and what they bought in the period after.
    times = F.array(*(
        F.struct(
            F.lit(p).alias("periods_ago"), F.col(f"n{p}").alias("n"),
            F.date_diff(F.date_sub(F.col("until"), days * p), F.col(f"last{p}")).alias("age"),
            (F.col(f"n{p - 1}") - F.col(f"n{p}") if p else F.lit(0)).cast("long").alias("later"),
        ) for p in range(3)
    ))
    alike = ["recency", "frequency"]
    groups = materialize(
        users.select(month_text(F.col("first")).alias("cohort_month"), F.inline(times)).where("n > 0")
        .groupBy(
            "periods_ago", "cohort_month", F.least(F.floor(F.col("age") / RECENCY_DAYS), F.lit(MOST_SPANS)).alias("recency"),
            F.least("n", F.lit(MOST_PURCHASES)).alias("frequency"),
        ).agg(F.count("*").alias("buyers"), F.sum("later").alias("later"))
    )
    # Each time learns from the one a period earlier; its own groups are there without weight.
    learned = (
        groups.where("periods_ago > 0").select((F.col("periods_ago") - 1).alias("periods_ago"), *alike, "buyers", "later")
        .unionByName(groups.where("periods_ago < 2").select("periods_ago", *alike, F.lit(0).alias("buyers"), F.lit(0).alias("later")))
        .groupBy("periods_ago", *alike).agg(F.sum("buyers").alias("seen"), F.sum("later").alias("made"))
    )

    def leaning(wider: Column, *keys: str) -> Column:
        within = Window.partitionBy("periods_ago", *keys)
        return (F.sum("made").over(within) + PRIOR_BUYERS * wider) / (F.sum("seen").over(within) + PRIOR_BUYERS)

    everyone = Window.partitionBy("periods_ago")
    mean = F.coalesce(F.try_divide(F.sum("made").over(everyone), F.sum("seen").over(everyone)), F.lit(0.0))
    rates = (
        learned.withColumn("rate", mean).withColumn("rate", leaning(F.col("rate"), "recency"))
        .withColumn("rate", leaning(F.col("rate"), *alike)).select("periods_ago", *alike, "rate")
    )

    def total(periods_ago: int, value: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("periods_ago") == periods_ago, value)), F.lit(0)).cast(kind)

    expected = F.col("buyers") * F.col("rate")
    return groups.where("periods_ago < 2").join(F.broadcast(rates), ["periods_ago", *alike]).groupBy("cohort_month").agg(
        total(1, F.col("buyers"), "long").alias("buyers"), total(1, F.col("later"), "long").alias("actual_purchases"),
        total(1, expected, "double").alias("expected_purchases"), total(0, expected, "double").alias("next_purchases"),
    )
