"""Active users of any range of days from small daily sketches.

A sketch estimates how many different users it has seen, and sketches of several days
can be merged. So a rollup with one sketch per day, country and device answers every
range of days, and its size depends on the calendar, not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2^12 registers: a standard error of about 1.6 %, and up to 4 KB per sketch.
SKETCH_SIZE = 12
ROLLUP_SCHEMA = "activity_date date, country string, device_type string, sketch binary"


def daily_user_sketches(stg_events: DataFrame, users: DataFrame) -> DataFrame:
    """One sketch of active users per day, country and device type.

    ``users`` has one row per user id; both attributes are NULL for users it lacks.
    Events become one row per user and day before they meet the users, so an account
    with a tenth of all events weighs no more than its days.
    """
    active = (
        stg_events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
        .select(F.to_date("event_time").alias("activity_date"), "user_id").distinct()
    )
    return (
        active.join(users.select("user_id", "country", "device_type"), "user_id", "left")
        .groupBy("activity_date", "country", "device_type").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("sketch"))
    )


def active_users(rollup: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Active users in the days up to each active day, overall and per country and device type.

    ``rollup`` may hold several sketches of a group. One column ``users_<n>d`` per window length;
    a value has a row on each active day with a user of it in the longest window.
    """
    named = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("").alias("value")),
        *(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in ("country", "device_type")),
    )
    # A day's sketch also opens the days after it, which may have no users of their own.
    offsets = F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
    days = (
        rollup.select("activity_date", "sketch", F.inline(named))
        .groupBy("activity_date", "dimension", "value").agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("dimension", "value", "activity_date", "sketch", offsets.alias("later"))
        .groupBy("dimension", "value", F.date_add("activity_date", F.col("later")).alias("activity_date"))
        .agg(F.max(F.when(F.col("later") == 0, F.col("sketch"))).alias("sketch"))
        .withColumn("day", F.unix_date("activity_date"))
    )
    order = Window.partitionBy("dimension", "value").orderBy("day")
    counts = days.select("activity_date", "dimension", "value", *(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(order.rangeBetween(1 - n, 0))), F.lit(0)).alias(f"users_{n}d")
        for n in windows
    ))
    return counts.join(F.broadcast(rollup.select("activity_date").distinct()), "activity_date", "left_semi")
