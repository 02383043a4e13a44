"""How the figures of the monthly funnel changed after they were first published.

A delivered row counts from the month it arrived until the month in which a later
delivery of its key arrived. So every delivery is worked through once, as a change
in that month, and running sums of the changes give the funnel as of any month. The
work grows with the deliveries, not with the number of months reported.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_number, month_number_text, month_text, parse_date
from funnelry.functions.numbers import pence_to_pounds, to_money, to_pence
from funnelry.functions.text import trim_spaces
from funnelry.sources.feeds import FEEDS, load_latest

#: Stage -> feed and date column that the calendar funnel counts it by.
STAGES = {
    "visitors": ("raw_users", "first_seen_date"),
    "activations": ("raw_users", "activation_date"),
    "signups": ("raw_signups", "signup_date"),
    "conversions": ("raw_conversions", "conversion_date"),
}


def _changes(delivered: DataFrame, name: str) -> DataFrame:
    """+1 in the month a row version starts to count and -1 in the month another replaces it."""
    feed = FEEDS[name]
    arrived = delivered.where("received_at IS NOT NULL").withColumn("since", month_number(F.col("received_at")))
    versions = load_latest(arrived, feed, per=["since"])
    # Rows without a key are never replaced, and all of them in one window would be one task's work.
    key = F.col(feed.key)
    replaced = F.lead("since").over(Window.partitionBy(feed.key).orderBy("since"))
    versions = versions.where(key.isNotNull()).withColumn("until", replaced).unionByName(
        versions.where(key.isNull()).withColumn("until", F.lit(None).cast("int"))
    )
    pence = to_pence(to_money(F.col("revenue"))) if "revenue" in feed.columns else F.lit(0)
    stages = F.array(*(
        F.struct(F.lit(stage).alias("stage"), month_text(parse_date(F.col(day))).alias("funnel_month"))
        for stage, (source, day) in STAGES.items() if source == name
    ))
    times = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
    return (
        versions.select(trim_spaces(F.col("user_id")).alias("user_id"), F.coalesce(pence, F.lit(0)).cast("long").alias("pence"), times.alias("times"), F.inline(stages))
        .where("stage = 'visitors' OR funnel_month IS NOT NULL")
        .select("stage", "funnel_month", "user_id", "pence", F.inline("times")).where("at IS NOT NULL")
    )


def funnel_restatements(delivered: Mapping[str, DataFrame]) -> DataFrame:
    """The calendar funnel as of the end of every month with deliveries, and what changed since the one before.

    ``delivered`` holds the user, signup and purchase feeds. Rows without a delivery
    time are left out. Changes are NULL where the funnel month wasn't reported before.
    """
    names = sorted({source for source, _ in STAGES.values()})
    # One row per stage, month, user and month of change, however often rows were delivered.
    per_user = (
        reduce(DataFrame.unionByName, (_changes(delivered[n], n) for n in names))
        .groupBy("stage", "funnel_month", "user_id", "at")
        .agg(F.sum("step").alias("rows"), F.sum(F.col("step") * F.col("pence")).alias("pence"))
    )
    so_far = Window.partitionBy("stage", "funnel_month", "user_id").orderBy("at")
    counted = per_user.withColumn("held", F.sum("rows").over(so_far)).select(
        "stage", "funnel_month", "at", "rows", "pence",
        F.when(F.col("user_id").isNull(), 0).otherwise(
            (F.col("held") > 0).cast("int") - (F.col("held") - F.col("rows") > 0).cast("int")
        ).alias("users"),
    )
    steps = counted.groupBy("stage", "funnel_month", "at").agg(*(F.sum(c).alias(c) for c in ("rows", "users", "pence")))

    # From here on, tables hold at most a row per stage, month and month of change.
    months = reduce(DataFrame.unionByName, (
        delivered[n].where("received_at IS NOT NULL").select(month_number(F.col("received_at")).alias("as_of")).distinct() for n in names
    )).distinct().withColumn("before", F.lag("as_of").over(Window.orderBy("as_of")))

    stages = ("visitors", "signups", "activations", "conversions")

    def users(stage: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("users"))), F.lit(0)).cast("long")

    totals = steps.join(F.broadcast(months), F.col("at") <= F.col("as_of")).groupBy("as_of", "before", "funnel_month").agg(
        *(users(s).alias(f"total_{s}") for s in stages),
        F.sum("pence").alias("pence"), F.sum(F.when(F.col("stage") == "visitors", F.col("rows"))).alias("rows"),
    ).where("rows > 0")
    earlier = Window.partitionBy("funnel_month").orderBy("as_of")

    def change(column: str) -> Column:
        return F.when(F.lag("as_of").over(earlier) == F.col("before"), F.col(column) - F.lag(column).over(earlier))

    return totals.select(
        month_number_text(F.col("as_of")).alias("as_of_month"), "funnel_month", *(f"total_{s}" for s in stages),
        pence_to_pounds(F.col("pence")).alias("total_revenue"), *(change(f"total_{s}").alias(f"{s}_change") for s in stages),
        pence_to_pounds(change("pence")).alias("revenue_change"),
    )
