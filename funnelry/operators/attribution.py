"""Revenue attribution to traffic sources: first touch, last touch, linear, Markov.

Purchases are matched to the buyer's sessions that start on or before the end
of the purchase day (UTC). First touch needs only each buyer's earliest
session, so sessions are reduced per user before the join. Last touch is an
as-of lookup (:func:`funnelry.operators.sequences.latest_before`). Linear
touch is a range join over the 30 days before the purchase, done as an
equi-join on (user, block of 30 days) followed by an exact time filter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelry.operators.purchases import not_refund
from funnelry.operators.sequences import consecutive_pairs, latest_before
from funnelry.operators.staging import STAGED_FEEDS_SQL
from funnelry.session import materialize

NO_TOUCH = "(none)"
LINEAR_WINDOW_DAYS = 30


def attributable_purchases(stg_conversions: DataFrame) -> DataFrame:
    """Purchases with user, date and revenue (refunds included, negative)."""
    return stg_conversions.where(
        F.col("user_id").isNotNull()
        & F.col("conversion_date").isNotNull()
        & F.col("revenue").isNotNull()
    ).select(
        "user_id",
        "revenue",
        F.date_add("conversion_date", 1).cast("timestamp").alias("_day_end"),
    )


def touch_sessions(stg_sessions: DataFrame) -> DataFrame:
    return stg_sessions.where(
        F.col("user_id").isNotNull() & F.col("session_start").isNotNull()
    ).select("user_id", "session_id", "session_start", "traffic_source")


def _summarise(credited: DataFrame) -> DataFrame:
    """(traffic_source, purchases, buyers, attributed_revenue) from credited purchases."""
    per_user = credited.groupBy("traffic_source", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")
    )
    return per_user.groupBy("traffic_source").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.sum("r").cast("double").alias("attributed_revenue"),
    )


def attribution_first_touch(stg_conversions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Each purchase to the source of the buyer's first session (if it began by then)."""
    first = touch_sessions(stg_sessions).groupBy("user_id").agg(
        F.min_by(
            F.struct("session_start", "traffic_source"), F.struct("session_start", "session_id")
        ).alias("f")
    )
    p = attributable_purchases(stg_conversions).join(first, "user_id", "left")
    source = F.when(
        F.col("f").isNotNull() & (F.col("f.session_start") < F.col("_day_end")),
        F.col("f.traffic_source"),
    ).otherwise(F.lit(NO_TOUCH))
    return _summarise(p.select("user_id", "revenue", source.alias("traffic_source")))


def attribution_last_touch(stg_conversions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Each purchase to the source of the buyer's latest session begun by the end of its day."""
    p = attributable_purchases(stg_conversions)
    s = touch_sessions(stg_sessions)
    looked = latest_before(
        p, s, "user_id", "_day_end", "session_start", "session_id", "traffic_source"
    )
    source = F.when(F.col("asof_found"), F.col("asof_value")).otherwise(F.lit(NO_TOUCH))
    return _summarise(looked.select("user_id", "revenue", source.alias("traffic_source")))


def _block(day: Column) -> Column:
    """Number of the block of days, as long as the window of linear touch, that holds a day."""
    return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / LINEAR_WINDOW_DAYS)


def window_blocks(probes: DataFrame) -> DataFrame:
    """The probes, each once for the one or two blocks of days that its window reaches into."""
    first, last = (_block(F.date_sub(F.to_date("_day_end"), days)) for days in (LINEAR_WINDOW_DAYS, 1))
    return probes.withColumn("_block", F.explode(F.array_distinct(F.array(first, last))))


def attribution_linear(stg_conversions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Each purchase split equally over the buyer's sessions in the prior 30 days.

    The touches of a purchase depend only on (buyer, purchase day), so
    purchases are first reduced to one probe per (user, day) carrying their
    revenue and count; only probes take part in the range join. They grow with
    the purchases, so they are shuffled and never sent whole to every executor.
    """
    probes = materialize(
        attributable_purchases(stg_conversions)
        .groupBy("user_id", "_day_end")
        .agg(F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_c"))
    )
    s = touch_sessions(stg_sessions).withColumn("_block", _block(F.to_date("session_start")))
    lo = F.col("_day_end") - F.expr(f"INTERVAL {LINEAR_WINDOW_DAYS} DAYS")
    touches = materialize(
        window_blocks(probes).hint("merge").join(s, ["user_id", "_block"])
        .where((F.col("session_start") >= lo) & (F.col("session_start") < F.col("_day_end")))
        .select("user_id", "_day_end", "_rev", "_c", "session_id", "traffic_source")
        .dropDuplicates(["user_id", "_day_end", "session_id"])
    )
    n = touches.groupBy("user_id", "_day_end").agg(F.count(F.lit(1)).alias("_n"))
    keys = ["user_id", "_day_end"]
    shared = (
        touches.join(n.hint("merge"), keys)
        .select("traffic_source", (F.col("_rev").cast("double") / F.col("_n")).alias("share"),
                F.col("_c").alias("t"))
    )
    untouched = probes.join(n.hint("merge"), keys, "left_anti").select(
        F.lit(NO_TOUCH).alias("traffic_source"), F.col("_rev").cast("double").alias("share"),
        F.lit(0).alias("t"),  # no session, so no pair of session and purchase
    )
    return shared.unionByName(untouched).groupBy("traffic_source").agg(
        F.sum("t").cast("long").alias("touches"), F.sum("share").alias("attributed_revenue")
    )


START, CONVERSION, NULL_STATE = "start", "conversion", "null"
#: Set before the name of a traffic source, so that none can be taken for another state.
SOURCE = "source:"


def markov_transition_counts(stg_conversions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """(from_state, to_state, n, buyers_with_path) of the session-path Markov chain.

    Buyers' paths end at their first purchase day with 'conversion', other
    users' paths end with 'null'. Consecutive sessions are paired per user
    within (user, day) slices, so no user's whole history is sorted at once.
    """
    first_buy = (
        stg_conversions.where(
            F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull()
            & not_refund(F.col("conversion_type"))
        )
        .groupBy("user_id")
        .agg(F.date_add(F.min("conversion_date"), 1).cast("timestamp").alias("_cut"))
    )
    s = stg_sessions.where(
        F.col("user_id").isNotNull() & F.col("session_start").isNotNull()
        & F.col("traffic_source").isNotNull()
    ).select("user_id", "session_id", "session_start", "traffic_source")
    s = s.withColumn("traffic_source", F.concat(F.lit(SOURCE), "traffic_source"))
    s = s.join(first_buy, "user_id", "left").where(
        F.col("_cut").isNull() | (F.col("session_start") < F.col("_cut"))
    )
    order = F.struct("session_start", "session_id")
    ends = s.groupBy("user_id").agg(
        F.min_by("traffic_source", order).alias("_first"),
        F.max_by("traffic_source", order).alias("_last"),
        F.max(F.col("_cut").isNotNull()).alias("_bought"),
    )
    pairs = consecutive_pairs(
        s.withColumn("_sid", F.coalesce("session_id", F.lit(""))),
        "user_id", F.to_date("session_start"),
        ["session_start", "_sid"], "traffic_source",
    ).select(F.col("from_value").alias("from_state"), F.col("to_value").alias("to_state"))
    starts = ends.select(F.lit(START).alias("from_state"), F.col("_first").alias("to_state"))
    finals = ends.select(
        F.col("_last").alias("from_state"),
        F.when(F.col("_bought"), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE)).alias("to_state"),
    )
    return pairs.unionByName(starts).unionByName(finals).groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("n")
    )


def _conversion_probability(states, index, counts, removed=None) -> float:
    """Probability of absorbing in 'conversion' from 'start' (removed state sends to null)."""
    k = len(states)
    q = np.zeros((k, k))
    r = np.zeros(k)
    for (a, b), n in counts.items():
        if a == removed:
            continue
        if b == CONVERSION:
            r[index[a]] += n
        elif b != NULL_STATE:
            q[index[a], index[b]] += n
    totals = np.zeros(k)
    for (a, _b), n in counts.items():
        if a != removed:
            totals[index[a]] += n
    totals[totals == 0] = 1.0
    q = q / totals[:, None]
    r = r / totals
    x = np.linalg.solve(np.eye(k) - q, r)
    return float(x[index[START]])


def markov_channel_attribution(stg_conversions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Removal effect of each traffic source in a first-order Markov chain of session paths.

    The removal effect is the relative drop ``1 - P'/P`` of the probability
    of reaching 'conversion' from 'start' when the source's state sends
    everything to 'null'; conversions are shared in proportion to the effects.

    The transition counts are aggregated in Spark; the chain has one state per
    traffic source plus start/conversion/null, so only that small count matrix
    (bounded by the number of sources squared) reaches the driver to be solved.
    """
    spark = stg_sessions.sparkSession
    rows = markov_transition_counts(stg_conversions, stg_sessions).collect()
    counts = {(r.from_state, r.to_state): int(r.n) for r in rows}
    sources = sorted({state for pair in counts for state in pair if state.startswith(SOURCE)})
    schema = "traffic_source string, removal_effect double, attributed_conversions double"
    if not sources:
        return spark.createDataFrame([], schema)
    states = [START, *sources]
    index = {st: i for i, st in enumerate(states)}
    conversions = sum(n for (a, b), n in counts.items() if b == CONVERSION)
    base = _conversion_probability(states, index, counts)
    effects = {
        src: (1.0 - _conversion_probability(states, index, counts, removed=src) / base)
        if base > 0 else 0.0
        for src in sources
    }
    total = sum(effects.values())
    out = [
        (src.removeprefix(SOURCE), eff, conversions * eff / total if total else 0.0)
        for src, eff in effects.items()
    ]
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------------------
# DuckDB statements over the delivered feeds.

_TOUCH_INPUTS_SQL = STAGED_FEEDS_SQL + """,
p AS (SELECT user_id, revenue, CAST(conversion_date + 1 AS TIMESTAMP) AS day_end
      FROM stg_conversions
      WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL AND revenue IS NOT NULL),
s AS (SELECT user_id, session_id, session_start, traffic_source FROM stg_sessions
      WHERE user_id IS NOT NULL AND session_start IS NOT NULL)
"""

_SUMMARY_SQL = """
SELECT traffic_source, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(sum(revenue) AS DOUBLE) AS attributed_revenue
FROM c GROUP BY traffic_source
"""

ATTRIBUTION_FIRST_TOUCH_SQL = _TOUCH_INPUTS_SQL + f""",
f AS (SELECT user_id, session_start, traffic_source FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) rn
        FROM s) WHERE rn = 1),
c AS (SELECT p.user_id, p.revenue,
             CASE WHEN f.session_start < p.day_end THEN f.traffic_source ELSE '{NO_TOUCH}' END
               AS traffic_source
      FROM p LEFT JOIN f ON p.user_id = f.user_id)
""" + _SUMMARY_SQL

ATTRIBUTION_LAST_TOUCH_SQL = _TOUCH_INPUTS_SQL + f""",
pi AS (SELECT row_number() OVER () AS pid, * FROM p),
m AS (SELECT pi.pid, s.traffic_source,
             row_number() OVER (PARTITION BY pi.pid
                                ORDER BY s.session_start DESC, s.session_id DESC) AS rn
      FROM pi JOIN s ON pi.user_id = s.user_id AND s.session_start < pi.day_end),
c AS (SELECT pi.user_id, pi.revenue,
             CASE WHEN m.pid IS NULL THEN '{NO_TOUCH}' ELSE m.traffic_source END AS traffic_source
      FROM pi LEFT JOIN m ON pi.pid = m.pid AND m.rn = 1)
""" + _SUMMARY_SQL

ATTRIBUTION_LINEAR_SQL = _TOUCH_INPUTS_SQL + f""",
pi AS (SELECT row_number() OVER () AS pid, * FROM p),
t AS (SELECT DISTINCT pi.pid, s.session_id, s.traffic_source
      FROM pi JOIN s ON pi.user_id = s.user_id
       AND s.session_start >= pi.day_end - INTERVAL {LINEAR_WINDOW_DAYS} DAY
       AND s.session_start < pi.day_end),
n AS (SELECT pid, count(*) AS n FROM t GROUP BY pid),
c AS (SELECT t.traffic_source, CAST(pi.revenue AS DOUBLE) / n.n AS share, 1 AS touch
      FROM t JOIN n USING (pid) JOIN pi USING (pid)
      UNION ALL
      SELECT '{NO_TOUCH}', CAST(pi.revenue AS DOUBLE), 0 FROM pi WHERE pid NOT IN (SELECT pid FROM n))
SELECT traffic_source, CAST(sum(touch) AS BIGINT) AS touches, sum(share) AS attributed_revenue
FROM c GROUP BY traffic_source
"""
