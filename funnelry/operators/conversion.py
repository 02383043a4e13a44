"""When and why visitors convert: conversion curves and the drivers of the monthly rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_text


def conversion_curves(users: DataFrame, stg_conversions: DataFrame, observed_until: DataFrame) -> DataFrame:
    """Share of each channel's visitors who have bought within any number of days.

    Visitors who haven't bought yet count only for the days they were observed
    (the Kaplan-Meier estimate). ``users`` has one row per user;
    ``observed_until`` has one row with one date, the end of observation. Users are
    counted per channel and day before days are put in order.
    """
    end = observed_until.toDF("end")
    first = (
        stg_conversions.where("coalesce(conversion_type, '') != 'refund' AND conversion_date IS NOT NULL")
        .join(F.broadcast(end), F.col("conversion_date") <= F.col("end"), "left_semi")
        .groupBy("user_id").agg(F.min("conversion_date").alias("bought"))
    )
    seen = users.select("user_id", "acquisition_channel", "first_seen_date").join(F.broadcast(end), F.col("first_seen_date") <= F.col("end"))
    day = F.greatest(F.datediff(F.coalesce("bought", "end"), "first_seen_date"), F.lit(0)).alias("day")
    days = seen.join(first, "user_id", "left").groupBy("acquisition_channel", day).agg(
        F.count("*").alias("users"), F.count("bought").alias("converted")
    )
    later = Window.partitionBy("acquisition_channel").orderBy(F.desc("day"))
    earlier = Window.partitionBy("acquisition_channel").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("users").over(later))
    left = F.product(1 - F.col("converted") / F.col("at_risk")).over(earlier)
    return at_risk.select("acquisition_channel", "day", "at_risk", "converted", (1 - left).alias("converted_share")).where("converted > 0")


def conversion_rate_drivers(users: DataFrame, rollup: DataFrame) -> DataFrame:
    """Split each month's change in conversion rate into who came and how they converted.

    For every channel, country and device: ``mix_effect``, the points that a
    changed share of visitors brought, and ``rate_effect``, those that a changed
    rate brought. Both add up to ``rate_change`` within a month and dimension. Only
    counts per month and value are compared.
    """
    bought = rollup.where("conversion_count > 0").select("user_id", F.lit(1).alias("bought")).distinct()
    dimensions = ("acquisition_channel", "country", "device_type")
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions))
    counts = (
        users.where("first_seen_date IS NOT NULL").join(bought, "user_id", "left")
        .select(month_text(F.col("first_seen_date")).alias("month"), "bought", F.inline(values))
        .groupBy("month", "dimension", "value").agg(F.count("*").alias("n"), F.count("bought").alias("k"))
    )
    # One row per month: few enough to order in one task.
    totals = counts.where(F.col("dimension") == dimensions[0]).groupBy("month").agg(F.sum("n").alias("all"), F.sum("k").alias("all_k"))
    previous = Window.orderBy("month")
    months = totals.select(
        "month", F.lag("month").over(previous).alias("before"), F.col("all").alias("n1"), (F.col("all_k") / F.col("all")).alias("rate1"),
        F.lag("all").over(previous).alias("n0"), F.lag(F.col("all_k") / F.col("all")).over(previous).alias("rate0"),
    ).where("before IS NOT NULL")
    months = F.broadcast(months)
    later = counts.join(months, "month").select("month", "dimension", "value", F.col("n").alias("b"), F.col("k").alias("bk"))
    earlier = counts.withColumnRenamed("month", "before").join(months, "before").select(
        "month", "dimension", "value", F.col("n").alias("a"), F.col("k").alias("ak")
    )
    both = later.unionByName(earlier, allowMissingColumns=True).groupBy("month", "dimension", "value").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("a", "ak", "b", "bk"))
    ).join(months, "month")
    c = F.col
    # A value without users in one month takes its rate from the other.
    r0 = F.when(c("a") > 0, c("ak") / c("a")).otherwise(c("bk") / F.nullif(c("b"), F.lit(0)))
    r1 = F.when(c("b") > 0, c("bk") / c("b")).otherwise(c("ak") / F.nullif(c("a"), F.lit(0)))
    s0, s1 = c("a") / c("n0"), c("b") / c("n1")
    return both.select(
        c("month").alias("cohort_month"), "dimension", "value",
        (100 * (s1 - s0) * ((r0 + r1) - (c("rate0") + c("rate1"))) / 2).alias("mix_effect"),
        (100 * (r1 - r0) * (s0 + s1) / 2).alias("rate_effect"),
        (100 * (c("rate1") - c("rate0"))).alias("rate_change"),
    )
