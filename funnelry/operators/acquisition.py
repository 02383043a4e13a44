"""What new users cost: spend per marketing campaign and per channel and month.

Every source is reduced to its group (campaign, or month and channel) before the
groups are put side by side by a union and one more aggregation. Grouping treats
NULL as a value, so spend and users without a campaign or month stay in the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_number, month_text
from funnelry.functions.numbers import money_ratio, pence_to_pounds, to_pence

CAMPAIGN_PATTERN = r"[?&]utm_campaign=([^&#]*)"


def landing_campaign(landing_page: Column) -> Column:
    """Campaign named in a landing-page link, as written; NULL if absent or empty."""
    return F.nullif(F.regexp_extract(landing_page, CAMPAIGN_PATTERN, 1), F.lit(""))


def _side_by_side(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row per key of any part; every other column is summed, 0 where a part lacks the key."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in rows.columns if c not in keys)
    )


def campaign_performance(
    stg_sessions: DataFrame, stg_users: DataFrame, rollup: DataFrame, stg_spend: DataFrame
) -> DataFrame:
    """Sessions, signed-up and converted users per campaign, against its cost.

    A user counts in every campaign that brought a session of theirs.
    """
    visits = stg_sessions.select(landing_campaign(F.col("landing_page")).alias("campaign"), "session_id", "user_id")
    stages = (
        stg_users.where("signup_date IS NOT NULL").select("user_id", F.lit(1).alias("signed"), F.lit(0).alias("bought"))
        .unionByName(rollup.where("conversion_count > 0").select("user_id", F.lit(0).alias("signed"), F.lit(1).alias("bought")))
        .groupBy("user_id").agg(F.max("signed").alias("signed"), F.max("bought").alias("bought"))
    )
    visitors = visits.where("user_id IS NOT NULL").select("campaign", "user_id").distinct().join(stages, "user_id", "left")
    table = _side_by_side([
        visits.groupBy("campaign").agg(F.count_distinct("session_id").alias("sessions")),
        visitors.groupBy("campaign").agg(
            F.count("*").alias("users"), F.sum("signed").alias("signed_up_users"), F.sum("bought").alias("converted_users")
        ),
        stg_spend.groupBy("campaign").agg(F.sum(to_pence(F.col("spend"))).alias("pence")),
    ], ["campaign"])
    spend = pence_to_pounds(F.col("pence"))
    return table.select(
        "campaign", "sessions", "users", "signed_up_users", "converted_users", spend.alias("spend"),
        money_ratio(spend, F.col("sessions")).alias("cost_per_session"),
        money_ratio(spend, F.col("converted_users")).alias("cost_per_converted_user"),
    )


def channel_acquisition_payback(
    stg_users: DataFrame, stg_conversions: DataFrame, cohorts: DataFrame, stg_spend: DataFrame
) -> DataFrame:
    """Cost of each channel's new users per month and the months until they pay it back.

    ``cohorts`` is the conversion cohort mart. Revenue counts by its date, refunds
    included; ``payback_months`` is 0 when the month of the spend already covers it.
    """
    keys = ["month", "acquisition_channel"]
    earned = (
        stg_conversions.where("conversion_date IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("user_id", month_number(F.col("conversion_date")).alias("earned_in"))
        .agg(F.sum(to_pence(F.col("revenue"))).alias("revenue"))
    )
    members = stg_users.select(
        month_text(F.col("first_seen_date")).alias("month"), "acquisition_channel", "user_id",
        month_number(F.col("first_seen_date")).alias("seen_in"),
    ).distinct()
    # One row per cohort and month since its start: bounded by the calendar, not by users.
    by_age = (
        members.join(earned, "user_id")
        .groupBy(*keys, F.greatest(F.col("earned_in") - F.col("seen_in"), F.lit(0)).alias("age"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    table = _side_by_side([
        stg_spend.groupBy(month_text(F.col("spend_date")).alias("month"), "acquisition_channel")
        .agg(F.sum(to_pence(F.col("spend"))).alias("spend")),
        cohorts.select(
            F.col("cohort_month").alias("month"), "acquisition_channel", F.col("cohort_users").alias("new_users"),
            "signed_up_users", "converted_users",
        ),
        by_age.groupBy(*keys).agg(F.sum("revenue").alias("revenue")),
    ], keys)
    so_far = Window.partitionBy(*keys).orderBy("age")
    running = by_age.select(
        F.col("month").alias("m"), F.col("acquisition_channel").alias("c"), "age", F.sum("revenue").over(so_far).alias("total")
    )
    paid = (
        table.where("spend > 0")
        .join(running, (F.col("month") == F.col("m")) & F.col("acquisition_channel").eqNullSafe(F.col("c")) & (F.col("total") >= F.col("spend")))
        .groupBy("m", "c").agg(F.min("age").cast("int").alias("payback_months"))
    )
    spend = pence_to_pounds(F.col("spend"))
    return table.join(
        paid, (F.col("month") == F.col("m")) & F.col("acquisition_channel").eqNullSafe(F.col("c")), "left"
    ).select(
        *keys, spend.alias("spend"), "new_users", "signed_up_users", "converted_users",
        money_ratio(spend, F.col("signed_up_users")).alias("cost_per_signup"),
        money_ratio(spend, F.col("converted_users")).alias("cost_per_converted_user"),
        pence_to_pounds(F.col("revenue")).alias("revenue"), "payback_months",
    )
