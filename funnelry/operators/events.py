"""Event and session analyses: de-duplication, sessionization, paths, daily activity.

Events are the largest feed and one monitoring account emits about one event
in ten, so per-user and per-session work here is split before it is ordered:
sessionization orders events within (user, day) and stitches days together
from small per-day summaries, and the session path takes a salted top-4 per
session before the final pick. Nothing collects a whole user or session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import parse_timestamp
from funnelry.functions.numbers import pct
from funnelry.functions.text import trim_spaces
from funnelry.operators.marts import sql_pct
from funnelry.operators.staging import STAGED_FEEDS_SQL, sql_timestamp
from funnelry.session import materialize

#: The product events of the funnel journey, in journey order.
JOURNEY_EVENTS = (
    "page_view", "view_pricing", "feature_viewed", "signup_started", "signup_completed",
    "activation_completed", "purchase_completed",
)

#: Steps of the ordered event funnel.
FUNNEL_STEPS = (
    "page_view", "signup_started", "signup_completed", "activation_completed",
    "purchase_completed",
)

SESSION_GAP_SECONDS = 30 * 60
PATH_LENGTH = 4
PATH_SALTS = 64


def dedupe_events(raw_events: DataFrame) -> DataFrame:
    """One row per trimmed event_id: the first delivery, with the delivery count.

    The kept row is the smallest by (received_at, event_time, session_id,
    user_id, event_name, page_name), NULLs first; a single aggregation with
    map-side combining, so repeated deliveries collapse before the shuffle.
    """
    order = F.struct(
        "received_at", "event_time", "session_id", "user_id", "event_name", "page_name"
    )
    return (
        raw_events.select(trim_spaces(F.col("event_id")).alias("event_id"), order.alias("r"))
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min("r").alias("r"), F.count(F.lit(1)).alias("delivery_count"))
        .select(
            "event_id", "r.session_id", "r.user_id", "r.event_time", "r.event_name",
            "r.page_name", "r.received_at", "delivery_count",
        )
    )


def _seconds(col: Column) -> Column:
    return F.unix_micros(col) / F.lit(1_000_000)


def assign_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``session_seq`` to events (user_id, event_id, event_time, ...) by inactivity gap.

    Per user, events ordered by (event_time, event_id) start a new session when
    more than ``gap_seconds`` pass since the previous event. One window pass
    orders events within (user, UTC day) partitions and marks starts after the
    day's first event; a per-(user, day) summary then decides, from the
    previous active day's last event, whether each day's first event starts a
    session and how many sessions began on earlier days. The window output is
    checkpointed because the summary and the join back both read it; no task
    ever holds all events of one user.
    """
    w = Window.partitionBy("user_id", "_day").orderBy("event_time", "event_id")
    prev = F.lag("event_time").over(w)
    gap = (_seconds(F.col("event_time")) - _seconds(prev)) > gap_seconds
    passed = (
        events.withColumn("_day", F.to_date("event_time"))
        .withColumn("_in_start", F.when(prev.isNotNull() & gap, 1).otherwise(0))
        .withColumn(
            "_run",
            F.sum("_in_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    passed = materialize(passed)
    days = passed.groupBy("user_id", "_day").agg(
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.sum("_in_start").alias("_n_in"),
    )
    # One row per (user, active day): small next to the events themselves.
    dw = Window.partitionBy("user_id").orderBy("_day")
    prev_last = F.lag("_last").over(dw)
    first_starts = F.when(
        prev_last.isNull() | ((_seconds(F.col("_first")) - _seconds(prev_last)) > gap_seconds), 1
    ).otherwise(0)
    days = days.withColumn("_first_start", first_starts).withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_n_in") + F.col("_first_start")).over(
                dw.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("user_id", "_day", "_first_start", "_offset")
    return (
        passed.join(days, ["user_id", "_day"])
        .withColumn(
            "session_seq", (F.col("_offset") + F.col("_first_start") + F.col("_run")).cast("int")
        )
        .drop("_day", "_in_start", "_run", "_first_start", "_offset")
    )


def sessionize_events(stg_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions rebuilt from events by a per-user inactivity gap (30 minutes by default)."""
    ev = stg_events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "event_id", "event_time", "event_name"
    )
    tagged = assign_sessions(ev, gap_seconds)
    return tagged.groupBy("user_id", "session_seq").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.min_by("event_name", F.struct("event_time", "event_id")).alias("first_event_name"),
    )


def session_activity_summary(stg_sessions: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Per delivered session id: user, times, duration, event counts and key events."""
    sessions = (
        stg_sessions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
        )
    )
    per_session = (
        stg_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("event_name").alias("distinct_event_names"),
            F.max(F.col("event_name") == "signup_completed").alias("has_signup_completed"),
            F.max(F.col("event_name") == "purchase_completed").alias("has_purchase_completed"),
        )
    )
    j = sessions.join(per_session, "session_id", "left")
    return j.select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("duration_seconds"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
        F.coalesce(F.col("distinct_event_names"), F.lit(0)).cast("long").alias(
            "distinct_event_names"
        ),
        F.coalesce(F.col("has_signup_completed"), F.lit(False)).alias("has_signup_completed"),
        F.coalesce(F.col("has_purchase_completed"), F.lit(False)).alias("has_purchase_completed"),
    )


def landing_page_path(col: Column) -> Column:
    """The landing page up to (not including) the first '?'; NULL stays NULL."""
    return F.substring_index(col, "?", 1)


def landing_page_performance(
    stg_sessions: DataFrame, stg_events: DataFrame, stg_users: DataFrame
) -> DataFrame:
    """Sessions, users, bounces and signed-up users per landing page path."""
    # Read three times below (per session, per user, page list): checkpointed once.
    s = materialize(stg_sessions.select(
        landing_page_path(F.col("landing_page")).alias("page"), "session_id", "user_id"))
    events_per_session = (
        stg_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_distinct("event_id").alias("n"))
    )
    signed_up = (
        stg_users.where(F.col("signup_date").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("signed", F.lit(True))
    )
    by_session = (
        s.where(F.col("session_id").isNotNull())
        .select("page", "session_id")
        .distinct()
        .join(events_per_session, "session_id", "left")
        .groupBy("page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("n") == 1, 1)).alias("bounce_sessions"),
        )
    )
    by_user = (
        s.where(F.col("user_id").isNotNull())
        .select("page", "user_id")
        .distinct()
        .join(signed_up, "user_id", "left")
        .groupBy("page")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col("signed"), 1)).alias("signed_up_users"),
        )
    )
    zero = F.lit(0).cast("long")
    # Union the per-page parts and sum them: NULL pages group together, no NULL-safe join.
    parts = (
        by_session.select("page", "sessions", "bounce_sessions",
                          zero.alias("users"), zero.alias("signed_up_users"))
        .unionByName(by_user.select("page", zero.alias("sessions"), zero.alias("bounce_sessions"),
                                    "users", "signed_up_users"))
        .unionByName(s.select("page", zero.alias("sessions"), zero.alias("bounce_sessions"),
                              zero.alias("users"), zero.alias("signed_up_users")))
    )
    j = parts.groupBy("page").agg(
        *[F.sum(c).alias(c) for c in ("sessions", "bounce_sessions", "users", "signed_up_users")]
    )
    sessions = F.coalesce(F.col("sessions"), F.lit(0)).cast("long")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    bounces = F.coalesce(F.col("bounce_sessions"), F.lit(0)).cast("long")
    signed = F.coalesce(F.col("signed_up_users"), F.lit(0)).cast("long")
    return j.select(
        "page",
        sessions.alias("sessions"),
        users.alias("users"),
        bounces.alias("bounce_sessions"),
        signed.alias("signed_up_users"),
        pct(bounces, sessions).alias("bounce_rate_pct"),
        pct(signed, users).alias("signup_rate_pct"),
    )


def traffic_source_monthly(stg_sessions: DataFrame) -> DataFrame:
    """Sessions, users and mean session length per traffic source and start month."""
    s = stg_sessions.where(F.col("session_start").isNotNull())
    duration = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    valid = F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    return s.groupBy(
        F.date_format("session_start", "yyyy-MM").alias("session_month"), "traffic_source"
    ).agg(
        F.count_distinct("session_id").cast("long").alias("sessions"),
        F.count_distinct("user_id").cast("long").alias("users"),
        F.avg(F.when(valid, duration)).alias("avg_duration_seconds"),
    )


def event_sequence_funnel(stg_events: DataFrame) -> DataFrame:
    """Users who perform the five journey steps in time order (no time limit).

    Step k is reached at the earliest step-k event at or after the time step
    k-1 was reached. Each step is one join and one per-user aggregation over
    that step's events only. The funnel events and each step's per-user
    result are checkpointed, so every step runs once instead of being
    re-derived inside each later step.
    """
    ev = materialize(
        stg_events.where(
            F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
            & F.col("event_name").isin(*FUNNEL_STEPS)
        ).select("user_id", "event_name", "event_time")
    )
    reached = materialize(
        ev.where(F.col("event_name") == FUNNEL_STEPS[0])
        .groupBy("user_id")
        .agg(F.min("event_time").alias("t"))
    )
    counts = [reached.select(F.lit(1).alias("step"), F.count(F.lit(1)).alias("users_reached"))]
    for i, name in enumerate(FUNNEL_STEPS[1:], start=2):
        step_events = ev.where(F.col("event_name") == name).select(
            "user_id", F.col("event_time").alias("et")
        )
        reached = materialize(
            step_events.join(reached, "user_id")
            .where(F.col("et") >= F.col("t"))
            .groupBy("user_id")
            .agg(F.min("et").alias("t"))
        )
        counts.append(reached.select(F.lit(i).alias("step"), F.count(F.lit(1)).alias("users_reached")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = F.element_at(F.array(*[F.lit(n) for n in FUNNEL_STEPS]), F.col("step"))
    w = Window.orderBy("step")
    prev = F.lag("users_reached").over(w)
    first = F.first("users_reached").over(w)
    # Five rows: the global window is over the step table only.
    return out.select(
        F.col("step").cast("int").alias("step"),
        names.alias("event_name"),
        F.col("users_reached").cast("long").alias("users_reached"),
        F.when(F.col("step") > 1, pct(F.col("users_reached"), prev)).alias("pct_of_previous"),
        pct(F.col("users_reached"), first).alias("pct_of_first"),
    )


def session_paths(stg_events: DataFrame, length: int = PATH_LENGTH,
                  salts: int = PATH_SALTS) -> DataFrame:
    """(session_id, path): the first ``length`` event names of each session joined by ' > '.

    A salted top-k: each (session, salt) slice keeps its first ``length``
    events, then the session picks its first ``length`` among at most
    ``salts * length`` candidates, so a huge session is never sorted in one task.
    """
    ev = stg_events.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    ev = ev.select(
        "session_id",
        F.struct("event_time", "event_id", F.coalesce("event_name", F.lit("(null)")).alias("n"))
        .alias("e"),
        F.pmod(F.xxhash64("event_id"), F.lit(salts)).alias("_salt"),
    )
    w = Window.partitionBy("session_id", "_salt").orderBy("e")
    candidates = ev.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= length)
    firsts = candidates.groupBy("session_id").agg(
        F.slice(F.array_sort(F.collect_list("e")), 1, length).alias("es")
    )
    return firsts.select(
        "session_id", F.array_join(F.transform("es", lambda x: x["n"]), " > ").alias("path")
    )


def top_session_paths(stg_events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most common session-start paths: rank, path, sessions."""
    counts = session_paths(stg_events).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    best = counts.orderBy(F.col("sessions").desc(), F.col("path").asc()).limit(top)
    w = Window.orderBy(F.col("sessions").desc(), F.col("path").asc())
    # At most ``top`` rows reach this window.
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "path",
        F.col("sessions").cast("long").alias("sessions"),
    )


def daily_active_users(stg_events: DataFrame) -> DataFrame:
    """Distinct active users and events per UTC day of event time."""
    return (
        stg_events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("activity_date"))
        .agg(
            F.count_distinct("user_id").cast("long").alias("active_users"),
            F.count_distinct("event_id").cast("long").alias("events"),
        )
    )


def approx_daily_active_users(stg_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily active users estimated with HyperLogLog++ (1% relative standard deviation).

    Users and events are counted apart: in one aggregation with exact distinct
    counts, Spark would keep a sketch of 13 kB for every single event.
    """
    timed = stg_events.where(F.col("event_time").isNotNull()).withColumn("activity_date", F.to_date("event_time"))
    users = timed.groupBy("activity_date").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users_approx"))
    counted = timed.groupBy("activity_date").agg(F.count_distinct("event_id").cast("long").alias("events"))
    return users.join(counted, "activity_date")


def event_name_daily_pivot(stg_events: DataFrame) -> DataFrame:
    """Daily distinct events per journey event name, plus all other names."""
    bucket = F.when(F.col("event_name").isin(*JOURNEY_EVENTS), F.col("event_name")).otherwise(
        F.lit("other_events")
    )
    d = (
        stg_events.where(F.col("event_time").isNotNull())
        .select(F.to_date("event_time").alias("activity_date"), bucket.alias("b"), "event_id")
        .where(F.col("event_id").isNotNull())
        .distinct()
    )
    cols = list(JOURNEY_EVENTS) + ["other_events"]
    p = d.groupBy("activity_date").pivot("b", cols).count()
    return p.select(
        "activity_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def late_arrival_report(raw_events: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows over 1 h / 24 h late, early rows and the worst delay."""
    t = parse_timestamp(F.col("event_time"))
    ev = raw_events.select(
        t.alias("t"), F.unix_micros(F.col("received_at").cast("timestamp")).alias("r")
    ).where(F.col("t").isNotNull())
    delay = F.col("r") - F.unix_micros("t")
    return ev.groupBy(F.to_date("t").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 3600 * 1_000_000, 1)).alias("late_1h"),
        F.count(F.when(delay > 86400 * 1_000_000, 1)).alias("late_24h"),
        F.count(F.when(delay < 0, 1)).alias("negative_delay"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the event analyses over the delivered feeds.

DEDUPE_EVENTS_SQL = """
SELECT k AS event_id, session_id, user_id, event_time, event_name, page_name, received_at,
       CAST(n AS BIGINT) AS delivery_count
FROM (SELECT trim(event_id, ' ') AS k, *,
             count(*) OVER (PARTITION BY trim(event_id, ' ')) AS n,
             row_number() OVER (PARTITION BY trim(event_id, ' ')
                                ORDER BY received_at NULLS FIRST, event_time NULLS FIRST,
                                         session_id NULLS FIRST, user_id NULLS FIRST,
                                         event_name NULLS FIRST, page_name NULLS FIRST) AS rn
      FROM raw_events WHERE event_id IS NOT NULL)
WHERE rn = 1
"""

SESSIONIZE_EVENTS_SQL = STAGED_FEEDS_SQL + f""",
e AS (SELECT user_id, event_id, event_time, event_name,
             lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev
      FROM stg_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > {SESSION_GAP_SECONDS}
                         THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY event_time, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
      FROM e)
SELECT user_id, CAST(seq AS INTEGER) AS session_seq, min(event_time) AS session_start,
       max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS event_count,
       first(event_name ORDER BY event_time, event_id) AS first_event_name
FROM s GROUP BY user_id, seq
"""

SESSION_ACTIVITY_SUMMARY_SQL = STAGED_FEEDS_SQL + """,
ss AS (SELECT session_id, min(user_id) AS user_id, min(session_start) AS session_start,
              max(session_end) AS session_end
       FROM stg_sessions WHERE session_id IS NOT NULL GROUP BY session_id),
es AS (SELECT session_id, count(DISTINCT event_id) AS n, count(DISTINCT event_name) AS k,
              bool_or(event_name = 'signup_completed') AS su,
              bool_or(event_name = 'purchase_completed') AS pu
       FROM stg_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT ss.session_id, ss.user_id, ss.session_start, ss.session_end,
       CAST(epoch(ss.session_end) - epoch(ss.session_start) AS BIGINT) AS duration_seconds,
       CAST(coalesce(es.n, 0) AS BIGINT) AS event_count,
       CAST(coalesce(es.k, 0) AS BIGINT) AS distinct_event_names,
       coalesce(es.su, false) AS has_signup_completed,
       coalesce(es.pu, false) AS has_purchase_completed
FROM ss LEFT JOIN es ON ss.session_id = es.session_id
"""

LANDING_PAGE_PERFORMANCE_SQL = STAGED_FEEDS_SQL + f""",
s AS (SELECT split_part(landing_page, '?', 1) AS page, session_id, user_id FROM stg_sessions),
n AS (SELECT session_id, count(DISTINCT event_id) AS n FROM stg_events
      WHERE session_id IS NOT NULL GROUP BY session_id),
su AS (SELECT DISTINCT user_id FROM stg_users WHERE signup_date IS NOT NULL),
g AS (SELECT s.page,
             CAST(count(DISTINCT s.session_id) AS BIGINT) AS sessions,
             CAST(count(DISTINCT s.user_id) AS BIGINT) AS users,
             CAST(count(DISTINCT CASE WHEN n.n = 1 THEN s.session_id END) AS BIGINT) AS b,
             CAST(count(DISTINCT CASE WHEN su.user_id IS NOT NULL THEN s.user_id END) AS BIGINT) AS su
      FROM s LEFT JOIN n ON s.session_id = n.session_id
             LEFT JOIN su ON s.user_id = su.user_id
      GROUP BY s.page)
SELECT page, sessions, users, b AS bounce_sessions, su AS signed_up_users,
       {sql_pct('b', 'sessions')} AS bounce_rate_pct, {sql_pct('su', 'users')} AS signup_rate_pct
FROM g
"""

TRAFFIC_SOURCE_MONTHLY_SQL = STAGED_FEEDS_SQL + """
SELECT strftime(session_start, '%Y-%m') AS session_month, traffic_source,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(CASE WHEN session_end IS NOT NULL AND session_end >= session_start
                THEN epoch(session_end) - epoch(session_start) END) AS avg_duration_seconds
FROM stg_sessions WHERE session_start IS NOT NULL GROUP BY 1, 2
"""

EVENT_SEQUENCE_FUNNEL_SQL = STAGED_FEEDS_SQL + f""",
e AS (SELECT user_id, event_name, event_time FROM stg_events
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT user_id, min(event_time) AS t FROM e WHERE event_name = 'page_view' GROUP BY 1),
s2 AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN s1 ON e.user_id = s1.user_id
       WHERE e.event_name = 'signup_started' AND e.event_time >= s1.t GROUP BY 1),
s3 AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN s2 ON e.user_id = s2.user_id
       WHERE e.event_name = 'signup_completed' AND e.event_time >= s2.t GROUP BY 1),
s4 AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN s3 ON e.user_id = s3.user_id
       WHERE e.event_name = 'activation_completed' AND e.event_time >= s3.t GROUP BY 1),
s5 AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN s4 ON e.user_id = s4.user_id
       WHERE e.event_name = 'purchase_completed' AND e.event_time >= s4.t GROUP BY 1),
c AS (SELECT 1 AS step, 'page_view' AS event_name, (SELECT count(*) FROM s1) AS n
      UNION ALL SELECT 2, 'signup_started', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'signup_completed', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, 'activation_completed', (SELECT count(*) FROM s4)
      UNION ALL SELECT 5, 'purchase_completed', (SELECT count(*) FROM s5)),
d AS (SELECT step, event_name, CAST(n AS BIGINT) AS n,
             lag(n) OVER (ORDER BY step) AS p, first_value(n) OVER (ORDER BY step) AS f FROM c)
SELECT CAST(step AS INTEGER) AS step, event_name, n AS users_reached,
       CASE WHEN step > 1 THEN {sql_pct('n', 'p')} END AS pct_of_previous,
       {sql_pct('n', 'f')} AS pct_of_first
FROM d
"""

TOP_SESSION_PATHS_SQL = STAGED_FEEDS_SQL + """,
r AS (SELECT session_id, coalesce(event_name, '(null)') AS n,
             row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS rn
      FROM stg_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT session_id, string_agg(n, ' > ' ORDER BY rn) AS path FROM r WHERE rn <= 4
      GROUP BY session_id),
c AS (SELECT path, count(*) AS sessions FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank, path,
       CAST(sessions AS BIGINT) AS sessions
FROM c ORDER BY sessions DESC, path LIMIT 20
"""

DAILY_ACTIVE_USERS_SQL = STAGED_FEEDS_SQL + """
SELECT CAST(event_time AS DATE) AS activity_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM stg_events WHERE event_time IS NOT NULL GROUP BY 1
"""

EVENT_NAME_DAILY_PIVOT_SQL = STAGED_FEEDS_SQL + """
SELECT CAST(event_time AS DATE) AS activity_date,
""" + ",\n".join(
    f"       CAST(count(DISTINCT CASE WHEN event_name = '{n}' THEN event_id END) AS BIGINT) AS {n}"
    for n in JOURNEY_EVENTS
) + """,
       CAST(count(DISTINCT CASE WHEN event_name IS NULL OR event_name NOT IN ("""
EVENT_NAME_DAILY_PIVOT_SQL += ", ".join(f"'{n}'" for n in JOURNEY_EVENTS) + """)
                                THEN event_id END) AS BIGINT) AS other_events
FROM stg_events WHERE event_time IS NOT NULL GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (SELECT {sql_timestamp('event_time')} AS t, received_at AS r FROM raw_events),
d AS (SELECT t, epoch_us(r) - epoch_us(t) AS us FROM e WHERE t IS NOT NULL)
SELECT CAST(t AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE us > 3600000000) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS late_24h,
       CAST(count(*) FILTER (WHERE us < 0) AS BIGINT) AS negative_delay,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
"""


def approx_session_duration_quantiles(stg_sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 session length per traffic source (Greenwald-Khanna sketch).

    ``accuracy`` 10000 keeps the rank error within 0.01% of the group size;
    every returned value is an observed duration.
    """
    d = stg_sessions.where(
        F.col("session_start").isNotNull()
        & F.col("session_end").isNotNull()
        & (F.col("session_end") >= F.col("session_start"))
    ).select(
        "traffic_source",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("d"),
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("traffic_source").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"), q.alias("q")
    ).select(
        "traffic_source", "sessions",
        F.col("q")[0].cast("long").alias("p50_seconds"),
        F.col("q")[1].cast("long").alias("p90_seconds"),
        F.col("q")[2].cast("long").alias("p99_seconds"),
    )
