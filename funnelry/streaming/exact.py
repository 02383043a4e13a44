"""Exact results of the streaming jobs, computed in batch over the whole stream.

A stream delivers rows in ``received_at`` order, rows with equal
``received_at`` together. These functions state what each streaming job must
have produced once every row has arrived, using the same rules, so that a
backfill, a restatement or a check of a running stream needs no replay. They
are built from aggregations and windows over small per-slice summaries, never
from one global ordering of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import parse_date, parse_timestamp
from funnelry.functions.numbers import sum_money, to_money
from funnelry.functions.text import lower_trimmed, trim_spaces
from funnelry.operators.events import SESSION_GAP_SECONDS, assign_sessions
from funnelry.operators.staging import sql_date, sql_lower, sql_timestamp, sql_trim
from funnelry.session import ensure_checkpoint_dir

WATERMARK_DELAY_SECONDS = 2 * 3600
DEDUPE_HORIZON_SECONDS = 7 * 86400

#: Funnel stage of each staged event name; every other name is level 0.
STAGE_LEVELS = {"signup_completed": 1, "activation_completed": 2, "purchase_completed": 3}
#: Stage name of each level.
STAGE_NAMES = ("visitor", "signed_up", "activated", "purchased")


def with_watermark(rows: DataFrame, time_col: str, delay_seconds: int) -> DataFrame:
    """Add ``_wm``: greatest ``time_col`` among rows with strictly earlier ``received_at``, minus delay.

    Distinct delivery times are summarised per delivery day; each day gets
    the maximum of all earlier days from a one-row-per-day window, and within
    a day a window over that day's distinct delivery times adds the earlier
    ones. The result is joined back on ``received_at``.
    """
    per_r = rows.groupBy("received_at").agg(F.max(time_col).alias("_mt")).withColumn(
        "_day", F.to_date("received_at")
    )
    in_day = Window.partitionBy("_day").orderBy("received_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_r = per_r.withColumn("_prior_in_day", F.max("_mt").over(in_day))
    days = per_r.groupBy("_day").agg(F.max("_mt").alias("_day_max"))
    # One row per delivery day: the running maximum over earlier days.
    days = days.withColumn(
        "_prior_days",
        F.max("_day_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_day", "_prior_days")
    marks = per_r.join(days, "_day").select(
        "received_at",
        (F.greatest("_prior_in_day", "_prior_days")
         - F.make_interval(secs=F.lit(delay_seconds))).alias("_wm"),
    )
    return rows.join(marks, "received_at")


def staged_event_rows(raw_events: DataFrame) -> DataFrame:
    """Every delivered event row with its staged fields (repeats kept)."""
    return raw_events.select(
        "received_at",
        trim_spaces(F.col("event_id")).alias("event_id"),
        trim_spaces(F.col("user_id")).alias("user_id"),
        parse_timestamp(F.col("event_time")).alias("event_time"),
        lower_trimmed(F.col("event_name")).alias("event_name"),
    )


def _late(col: Column) -> Column:
    return F.col("_wm").isNotNull() & (col < F.col("_wm"))


def event_counts_hourly(raw_events: DataFrame) -> DataFrame:
    """Per one-hour event-time window: rows accepted and rows late under a 2-hour watermark."""
    rows = staged_event_rows(raw_events).where(F.col("event_time").isNotNull())
    marked = with_watermark(rows, "event_time", WATERMARK_DELAY_SECONDS)
    late = _late(F.col("event_time"))
    return marked.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.when(~late, 1)).cast("long").alias("accepted_rows"),
        F.count(F.when(late, 1)).cast("long").alias("late_rows"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "accepted_rows", "late_rows",
    )


def sessionize_accepted(raw_events: DataFrame) -> DataFrame:
    """Sessions (30-minute gap) of the rows a 2-hour watermark accepts; repeats count."""
    rows = staged_event_rows(raw_events).where(F.col("event_time").isNotNull())
    marked = with_watermark(rows, "event_time", WATERMARK_DELAY_SECONDS)
    kept = marked.where(~_late(F.col("event_time")) & F.col("user_id").isNotNull()).select(
        "user_id", F.coalesce("event_id", F.lit("")).alias("event_id"), "event_time"
    )
    tagged = assign_sessions(kept, SESSION_GAP_SECONDS)
    return tagged.groupBy("user_id", "session_seq").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("event_count"),
    ).drop("session_seq")


def stage_level(name: Column) -> Column:
    """Funnel level of a staged event name (0 for any other or NULL name)."""
    expr = F.lit(0)
    for n, lvl in STAGE_LEVELS.items():
        expr = F.when(name == n, F.lit(lvl)).otherwise(expr)
    return expr


def user_stage_progress_from_levels(per_level: DataFrame) -> DataFrame:
    """Final per-user stage from (user_id, level, first_at, rows) summaries."""
    per_user = per_level.groupBy("user_id").agg(
        F.max_by(F.struct("level", "first_at"), "level").alias("top"),
        F.sum("rows").cast("long").alias("events"),
    )
    names = F.array(*[F.lit(n) for n in STAGE_NAMES])
    return per_user.select(
        "user_id",
        F.element_at(names, F.col("top.level") + 1).alias("stage"),
        F.col("top.level").cast("int").alias("stage_level"),
        F.col("top.first_at").alias("reached_at"),
        "events",
    )


def user_stage_progress(raw_events: DataFrame) -> DataFrame:
    """Furthest stage per user, when first reached, and rows seen (order-independent)."""
    rows = staged_event_rows(raw_events).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    per_level = rows.groupBy("user_id", stage_level(F.col("event_name")).alias("level")).agg(
        F.min("event_time").alias("first_at"), F.count(F.lit(1)).alias("rows")
    )
    return user_stage_progress_from_levels(per_level)


def dedupe_within_horizon(raw_events: DataFrame,
                          horizon_seconds: int = DEDUPE_HORIZON_SECONDS) -> DataFrame:
    """Rows emitted by de-duplicating on trimmed event_id within a delivery horizon.

    Per key the first row is emitted; the next emitted row is the first one
    delivered more than the horizon after the last emitted one, and so on.
    Each round emits at most one row per key with one aggregation, so the
    number of rounds is bounded by the delivery span over the horizon.
    """
    rows = raw_events.select(
        trim_spaces(F.col("event_id")).alias("event_id"), "event_time", "received_at"
    ).where(F.col("event_id").isNotNull())
    spark = raw_events.sparkSession
    ensure_checkpoint_dir(spark)
    emitted = None
    last = None
    while True:
        # Keys emitted in the previous round look for their next row past the horizon;
        # a key with none has emitted everything it will.
        cand = rows if last is None else rows.join(last, "event_id").where(
            F.unix_micros(F.col("received_at").cast("timestamp"))
            > F.unix_micros(F.col("_last").cast("timestamp")) + horizon_seconds * 1_000_000
        ).drop("_last")
        pick = cand.groupBy("event_id").agg(F.min(F.struct("received_at", "event_time")).alias("p"))
        # Each round's picks are checkpointed: later rounds reuse them without lineage growth.
        pick = pick.select("event_id", "p.event_time", "p.received_at").checkpoint()
        if not pick.limit(1).collect():
            break
        emitted = pick if emitted is None else emitted.unionByName(pick)
        last = pick.select("event_id", F.col("received_at").alias("_last"))
    if emitted is None:
        return spark.createDataFrame([], "event_id string, event_time string, "
                                         "received_at timestamp_ntz")
    return emitted


def daily_revenue(raw_conversions: DataFrame) -> DataFrame:
    """Per purchase date: purchases counted once per id (first arrival) and their revenue."""
    rows = raw_conversions.select(
        trim_spaces(F.col("conversion_id")).alias("cid"),
        parse_date(F.col("conversion_date")).alias("conversion_date"),
        to_money(F.col("revenue")).alias("revenue"),
        F.struct("received_at", "conversion_id", "user_id", "conversion_date", "conversion_type",
                 "revenue", "plan_name").alias("o"),
    ).where(F.col("conversion_date").isNotNull())
    firsts = rows.where(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.min_by(F.struct("conversion_date", "revenue"), "o").alias("f")
    ).select("f.conversion_date", "f.revenue")
    counted = firsts.unionByName(
        rows.where(F.col("cid").isNull()).select("conversion_date", "revenue")
    )
    return counted.groupBy("conversion_date").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"), sum_money(F.col("revenue")).alias("revenue")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the final stream results over the delivered feeds.

_STAGED_EVENT_ROWS_SQL = f"""
WITH e AS (
  SELECT received_at, {sql_trim('event_id')} AS event_id, {sql_trim('user_id')} AS user_id,
         {sql_timestamp('event_time')} AS event_time, {sql_lower('event_name')} AS event_name
  FROM raw_events),
r AS (SELECT received_at, max(event_time) AS mt FROM e WHERE event_time IS NOT NULL GROUP BY 1),
m AS (SELECT received_at,
             max(mt) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL {WATERMARK_DELAY_SECONDS} SECOND AS wm
      FROM r),
x AS (SELECT e.*, m.wm, (m.wm IS NOT NULL AND e.event_time < m.wm) AS late
      FROM e JOIN m USING (received_at) WHERE e.event_time IS NOT NULL)
"""

STREAM_EVENT_COUNTS_HOURLY_SQL = _STAGED_EVENT_ROWS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS accepted_rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM x GROUP BY 1, 2
"""

STREAM_SESSIONIZE_SQL = _STAGED_EVENT_ROWS_SQL + f""",
k AS (SELECT user_id, coalesce(event_id, '') AS event_id, event_time,
             lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, coalesce(event_id, ''))
               AS prev
      FROM x WHERE NOT late AND user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > {SESSION_GAP_SECONDS}
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
      FROM k)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS event_count
FROM s GROUP BY user_id, seq
"""

STREAM_USER_STAGE_PROGRESS_SQL = f"""
WITH e AS (
  SELECT {sql_trim('user_id')} AS user_id, {sql_timestamp('event_time')} AS event_time,
         CASE {sql_lower('event_name')} {" ".join(f"WHEN '{n}' THEN {lvl}" for n, lvl in STAGE_LEVELS.items())}
              ELSE 0 END AS level
  FROM raw_events),
l AS (SELECT user_id, level, min(event_time) AS first_at, count(*) AS n FROM e
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, max(level) AS top, sum(n) AS events FROM l GROUP BY 1)
SELECT u.user_id,
       [{", ".join(f"'{n}'" for n in STAGE_NAMES)}][u.top + 1] AS stage,
       CAST(u.top AS INTEGER) AS stage_level, l.first_at AS reached_at,
       CAST(u.events AS BIGINT) AS events
FROM u JOIN l ON u.user_id = l.user_id AND u.top = l.level
"""

STREAM_DAILY_REVENUE_SQL = f"""
WITH c AS (
  SELECT {sql_trim('conversion_id')} AS cid, {sql_date('conversion_date')} AS conversion_date,
         CAST(CAST(revenue AS VARCHAR) AS DECIMAL(18,2)) AS rev,
         row_number() OVER (PARTITION BY {sql_trim('conversion_id')}
                            ORDER BY received_at, conversion_id, user_id NULLS FIRST,
                                     conversion_date NULLS FIRST, conversion_type NULLS FIRST,
                                     revenue NULLS FIRST, plan_name NULLS FIRST) AS rn
  FROM raw_conversions WHERE {sql_date('conversion_date')} IS NOT NULL)
SELECT conversion_date, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(rev) AS DOUBLE) AS revenue
FROM c WHERE cid IS NULL OR rn = 1 GROUP BY 1
"""
