"""Refunds matched to the purchases they pay back, first in, first out.

The purchases of a user, laid end to end in their order, form one line of pence,
and refunds use it up from its start. Where refund k ends on that line follows
from running sums alone: with ``R`` the refunds so far and ``P`` the purchases up
to the refund's date, it is ``R + min(0, lowest P - R so far)``, as a refund that
found too little left leaves a gap that no later one fills. Cutting the line at
the ends of all purchases and refunds gives the matches; no refund is compared
with every purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.numbers import pence_to_pounds, to_pence


def match_refunds(stg_conversions: DataFrame) -> DataFrame:
    """One row per refund and purchase it takes from, and per refund with an unmatched rest.

    Only the purchases of users who have refunds are ordered.
    """
    kind = F.coalesce("conversion_type", F.lit("")) == "refund"
    rows = stg_conversions.select(
        "user_id", F.col("conversion_id").alias("id"), F.col("conversion_date").alias("date"), "plan_name",
        kind.alias("refund"), to_pence(F.col("revenue")).alias("pence"),
    ).where(F.when(F.col("refund"), F.col("pence") < 0).otherwise(F.col("pence") > 0))
    settled = F.col("user_id").isNotNull() & F.col("date").isNotNull()
    with_refunds = rows.where(settled & F.col("refund")).select("user_id").distinct()
    line = rows.where(settled).join(with_refunds, "user_id", "left_semi")

    # Of one date, purchases come first: a refund may take from them.
    order = ["date", "refund", F.asc_nulls_last("id"), "pence", F.asc_nulls_last("plan_name")]
    so_far = Window.partitionBy("user_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.sum(F.when(F.col("refund"), 0).otherwise(F.col("pence"))).over(so_far)
    back = F.sum(F.when(F.col("refund"), -F.col("pence")).otherwise(0)).over(so_far)
    ends = line.withColumn("bought", bought).withColumn("back", back)
    short = F.min(F.when(F.col("refund"), F.col("bought") - F.col("back"))).over(so_far)
    used = F.col("back") + F.least(F.lit(0), F.coalesce(short, F.lit(0)))
    ends = ends.withColumn("end", F.when(F.col("refund"), used).otherwise(F.col("bought")))
    before = F.coalesce(F.lag(F.when(F.col("refund"), F.col("end"))).over(Window.partitionBy("user_id", "refund").orderBy(*order)), F.lit(0))
    ends = ends.withColumn("taken", F.when(F.col("refund"), F.col("end") - before))

    entry = F.struct("id", "date", "plan_name")
    # Refunds that found nothing have no piece of the line.
    cuts = ends.where("NOT refund OR taken > 0").select("user_id", "end", F.when(F.col("refund"), entry).alias("r"), F.when(~F.col("refund"), entry).alias("p"))
    along = Window.partitionBy("user_id").orderBy("end")
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = cuts.select(
        "user_id", F.first("r", ignorenulls=True).over(ahead).alias("r"), F.first("p", ignorenulls=True).over(ahead).alias("p"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("pence"),
    ).where("pence > 0 AND r IS NOT NULL")
    matched = pieces.select("user_id", F.col("r.id").alias("refund_id"), F.col("r.date").alias("refund_date"), F.col("p.id").alias("purchase_id"),
                            F.col("p.date").alias("purchase_date"), F.col("p.plan_name").alias("plan_name"), "pence")
    rest = ends.where("refund").select("user_id", "id", "date", (-F.col("pence") - F.col("taken")).alias("pence")).where("pence > 0")
    rest = rest.unionByName(rows.where(F.col("refund") & ~settled).select("user_id", "id", "date", (-F.col("pence")).alias("pence")))
    unmatched = rest.select("user_id", F.col("id").alias("refund_id"), F.col("date").alias("refund_date"), "pence")
    return matched.unionByName(unmatched, allowMissingColumns=True).withColumn("amount", pence_to_pounds(F.col("pence"))).drop("pence")
