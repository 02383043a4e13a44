"""Cohort, timing, retention and monitoring analyses of the funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_text
from funnelry.functions.numbers import money_ratio, pct, to_pence
from funnelry.operators.marts import sql_pct
from funnelry.operators.purchases import not_refund
from funnelry.operators.segments import USER_FUNNEL_BASE_SQL_CTE
from funnelry.operators.staging import STAGED_FEEDS_SQL

SIGNUP_WINDOW_DAYS = 7
ACTIVATION_WINDOW_DAYS = 14
PURCHASE_WINDOW_DAYS = 30
RETENTION_MONTHS = 12
ANOMALY_LOOKBACK_DAYS = 28
ANOMALY_Z = 3.0


def first_purchase_dates(stg_conversions: DataFrame) -> DataFrame:
    """(user_id, first_purchase): earliest non-refund purchase date per user."""
    return (
        stg_conversions.where(
            F.col("user_id").isNotNull()
            & F.col("conversion_date").isNotNull()
            & not_refund(F.col("conversion_type"))
        )
        .groupBy("user_id")
        .agg(F.min("conversion_date").alias("first_purchase"))
    )


def _within(later: Column, earlier: Column, days: int) -> Column:
    d = F.datediff(later, earlier)
    return later.isNotNull() & (d >= 0) & (d <= days)


def conversion_window_funnel(stg_users: DataFrame, stg_conversions: DataFrame) -> DataFrame:
    """Per first-seen month: users signing up in 7, activating in 14 and buying in 30 days."""
    users = (
        stg_users.where(F.col("user_id").isNotNull() & F.col("first_seen_date").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("first_seen_date").alias("fs"),
            F.min("signup_date").alias("su"),
            F.min("activation_date").alias("ac"),
        )
        .join(first_purchase_dates(stg_conversions), "user_id", "left")
    )
    g = users.groupBy(month_text(F.col("fs")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(_within(F.col("su"), F.col("fs"), SIGNUP_WINDOW_DAYS), 1)).alias("s"),
        F.count(F.when(_within(F.col("ac"), F.col("fs"), ACTIVATION_WINDOW_DAYS), 1)).alias("a"),
        F.count(F.when(_within(F.col("first_purchase"), F.col("fs"), PURCHASE_WINDOW_DAYS), 1))
        .alias("c"),
    )
    return g.select(
        "cohort_month",
        F.col("users").cast("long").alias("users"),
        F.col("s").cast("long").alias("signed_up_7d"),
        F.col("a").cast("long").alias("activated_14d"),
        F.col("c").cast("long").alias("converted_30d"),
        pct(F.col("c"), F.col("users")).alias("converted_30d_pct"),
    )


def _lower_percentile(counts: DataFrame, keys: list[str], value: str, q_num: int, q_den: int):
    """Smallest value whose cumulative count reaches q_num/q_den of the group.

    ``counts`` has one row per (keys, value) with a count ``n``; the window runs
    over distinct values per group, never over raw rows.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = Window.partitionBy(*keys)
    c = counts.withColumn("_cum", F.sum("n").over(w)).withColumn("_tot", F.sum("n").over(total))
    return c.where(F.col("_cum") * q_den >= F.col("_tot") * q_num).groupBy(*keys).agg(
        F.min(value).alias("v")
    )


def stage_lag_by_channel(base: DataFrame, stg_conversions: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of days between stages, per channel."""
    fp = first_purchase_dates(stg_conversions)
    rows = base.join(fp, "user_id", "left")
    lags = rows.select(
        "acquisition_channel",
        F.explode(
            F.array(
                F.struct(F.lit("signup").alias("stage"),
                         F.datediff("signup_date", "first_seen_date").alias("lag")),
                F.struct(F.lit("activation").alias("stage"),
                         F.datediff("activation_date", "signup_date").alias("lag")),
                F.struct(F.lit("purchase").alias("stage"),
                         F.datediff("first_purchase", "activation_date").alias("lag")),
            )
        ).alias("x"),
    ).select("acquisition_channel", "x.stage", "x.lag").where(F.col("lag").isNotNull())
    keys = ["acquisition_channel", "stage"]
    counts = lags.groupBy(*keys, "lag").agg(F.count(F.lit(1)).alias("n"))
    users = counts.groupBy(*keys).agg(F.sum("n").cast("long").alias("users"))
    med = _lower_percentile(counts, keys, "lag", 1, 2).withColumnRenamed("v", "median_days")
    p90 = _lower_percentile(counts, keys, "lag", 9, 10).withColumnRenamed("v", "p90_days")
    return users.join(med, keys).join(p90, keys).select(
        *keys, "users", F.col("median_days").cast("long"), F.col("p90_days").cast("long")
    )


def _month_index(col: Column) -> Column:
    return F.year(col) * 12 + F.month(col) - 1


def retention_after_conversion(stg_conversions: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Monthly share of buyers with sessions after their first purchase month."""
    buyers = first_purchase_dates(stg_conversions).select(
        "user_id", _month_index(F.col("first_purchase")).alias("cm")
    )
    session_months = (
        stg_sessions.where(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
        .select("user_id", _month_index(F.col("session_start")).alias("sm"))
        .distinct()
    )
    active = (
        session_months.join(buyers, "user_id")
        .where(F.col("sm") >= F.col("cm"))
        .groupBy("cm", (F.col("sm") - F.col("cm")).alias("k"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    cohorts = buyers.groupBy("cm").agg(F.count(F.lit(1)).alias("buyers"))
    # The last session month, attached through a window over the small cohort table.
    last_month = session_months.agg(F.max("sm").alias("last")).select(
        F.lit(None).cast("int").alias("cm"), F.lit(None).cast("long").alias("buyers"), "last"
    )
    grid = (
        cohorts.select("cm", "buyers", F.lit(None).cast("int").alias("last"))
        .unionByName(last_month)
        .withColumn("last", F.max("last").over(Window.partitionBy()))
        .where(F.col("cm").isNotNull() & F.col("last").isNotNull())
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.greatest(F.col("last") - F.col("cm"),
                                                                   F.lit(0)))))
        .where(F.col("cm") + F.col("k") <= F.col("last"))
    )
    out = grid.join(active, ["cm", "k"], "left")
    retained = F.coalesce(F.col("retained"), F.lit(0)).cast("long")
    month = F.format_string(
        "%04d-%02d", (F.col("cm") / 12).cast("int"), (F.col("cm") % 12 + 1).cast("int")
    )
    return out.select(
        month.alias("conversion_month"),
        F.col("k").cast("int").alias("month_offset"),
        F.col("buyers").cast("long").alias("buyers"),
        retained.alias("retained"),
        pct(retained, F.col("buyers")).alias("retention_pct"),
    )


def cohort_activity_retention(stg_users: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Share of each first-seen cohort with sessions in each of the next twelve months."""
    users = (
        stg_users.where(F.col("user_id").isNotNull() & F.col("first_seen_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("first_seen_date").alias("fs"))
        .select("user_id", "fs", _month_index(F.col("fs")).alias("cm"))
    )
    # One row per user and day, so that an account with very many sessions joins as few rows.
    sessions = stg_sessions.where(
        F.col("user_id").isNotNull() & F.col("session_start").isNotNull()
    ).select("user_id", F.to_date("session_start").alias("sd")).distinct()
    active = (
        sessions.join(users, "user_id")
        .where(F.col("sd") >= F.col("fs"))
        .select("user_id", "cm", (_month_index(F.col("sd")) - F.col("cm")).alias("k"))
        .where(F.col("k") <= RETENTION_MONTHS)
        .distinct()
        .groupBy("cm", "k")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    grid = (
        users.groupBy("cm")
        .agg(F.count(F.lit(1)).alias("cohort_users"))
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(RETENTION_MONTHS))))
    )
    out = grid.join(active, ["cm", "k"], "left")
    act = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    month = F.format_string(
        "%04d-%02d", (F.col("cm") / 12).cast("int"), (F.col("cm") % 12 + 1).cast("int")
    )
    return out.select(
        month.alias("cohort_month"),
        F.col("k").cast("int").alias("month_offset"),
        F.col("cohort_users").cast("long").alias("cohort_users"),
        act.alias("active_users"),
        pct(act, F.col("cohort_users")).alias("active_pct"),
    )


def signup_attempt_summary(stg_signups: DataFrame) -> DataFrame:
    """Signup attempts by method and status, with users and users who retried."""
    keys = ["signup_method", "signup_status"]
    attempts = stg_signups.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"))
    per_user = (
        stg_signups.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("tries"))
    )
    users = (
        stg_signups.where(F.col("user_id").isNotNull())
        .select(*keys, "user_id")
        .distinct()
        .join(per_user, "user_id")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col("tries") >= 2, 1)).alias("users_with_retry"),
        )
    )
    zero = F.lit(0).cast("long")
    parts = attempts.select(*keys, "attempts", zero.alias("users"),
                            zero.alias("users_with_retry")).unionByName(
        users.select(*keys, zero.alias("attempts"), "users", "users_with_retry")
    )
    return parts.groupBy(*keys).agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("users").cast("long").alias("users"),
        F.sum("users_with_retry").cast("long").alias("users_with_retry"),
    )


def daily_signup_anomalies(stg_signups: DataFrame) -> DataFrame:
    """Days whose completed signups are over three standard deviations from the prior 28 days.

    Works on one row per calendar day, so the trailing window's size is the
    number of days in the range, not the number of signups.
    """
    done = stg_signups.where(
        (F.col("signup_status") == "completed")
        & F.col("user_id").isNotNull()
        & F.col("signup_date").isNotNull()
    )
    daily = done.groupBy("signup_date").agg(F.count_distinct("user_id").alias("signups"))
    days = daily.agg(F.min("signup_date").alias("lo"), F.max("signup_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("signup_date")
    )
    d = days.join(daily, "signup_date", "left").select(
        "signup_date", F.coalesce(F.col("signups"), F.lit(0)).cast("long").alias("signups")
    )
    w = Window.orderBy("signup_date").rowsBetween(-ANOMALY_LOOKBACK_DAYS, -1)
    n = F.count("signups").over(w)
    mean = F.when(n >= ANOMALY_LOOKBACK_DAYS, F.avg("signups").over(w))
    std = F.when(n >= ANOMALY_LOOKBACK_DAYS, F.stddev_pop("signups").over(w))
    d = d.select("signup_date", "signups", mean.alias("trailing_mean"), std.alias("trailing_std"))
    z = F.when(
        F.col("trailing_std").isNotNull() & (F.col("trailing_std") != 0),
        (F.col("signups") - F.col("trailing_mean")) / F.col("trailing_std"),
    )
    return d.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > ANOMALY_Z, F.lit(False))
    )


def funnel_cube_channel_country_device(base: DataFrame) -> DataFrame:
    """Funnel totals for every subset of (channel, country, device), with a grand total.

    Rows are first reduced to one per (channel, country, device, user), then
    the cube counts distinct users per grouping (subtotals are not sums).
    """
    dims = ["acquisition_channel", "country", "device_type"]
    per_user = base.groupBy(*dims, "user_id").agg(
        F.sum("did_signup").alias("s"),
        F.sum("did_activate").alias("a"),
        F.sum("did_convert").alias("c"),
        F.sum(to_pence(F.col("total_revenue"))).alias("p"),
    )
    cube = per_user.cube(*dims).agg(
        F.grouping_id(*dims).alias("_gid"),
        F.count_distinct("user_id").cast("long").alias("users"),
        F.sum("s").cast("long").alias("signups"),
        F.sum("a").cast("long").alias("activations"),
        F.sum("c").cast("long").alias("converted"),
        (F.sum("p").cast("long") / 100.0).alias("revenue"),
    )
    level = (
        F.lit(3)
        - F.col("_gid").bitwiseAND(1).cast("int")
        - F.shiftright(F.col("_gid"), 1).bitwiseAND(1).cast("int")
        - F.shiftright(F.col("_gid"), 2).bitwiseAND(1).cast("int")
    )
    return cube.select(
        level.cast("int").alias("grouping_level"), *dims, "users", "signups", "activations",
        "converted", "revenue",
    )


# ---------------------------------------------------------------------------
# DuckDB statements over the delivered feeds.

_FIRST_PURCHASE_SQL = """,
fp AS (SELECT user_id, min(conversion_date) AS first_purchase FROM stg_conversions
       WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL
         AND (conversion_type IS NULL OR conversion_type <> 'refund')
       GROUP BY user_id)
"""


def _sql_within(later: str, earlier: str, days: int) -> str:
    return f"({later} IS NOT NULL AND {later} - {earlier} BETWEEN 0 AND {days})"


CONVERSION_WINDOW_FUNNEL_SQL = STAGED_FEEDS_SQL + _FIRST_PURCHASE_SQL + f""",
u AS (SELECT user_id, min(first_seen_date) AS fs, min(signup_date) AS su,
             min(activation_date) AS ac
      FROM stg_users WHERE user_id IS NOT NULL AND first_seen_date IS NOT NULL GROUP BY 1),
g AS (SELECT strftime(fs, '%Y-%m') AS cohort_month, count(*) AS n,
             count(*) FILTER (WHERE {_sql_within('su', 'fs', SIGNUP_WINDOW_DAYS)}) AS s,
             count(*) FILTER (WHERE {_sql_within('ac', 'fs', ACTIVATION_WINDOW_DAYS)}) AS a,
             count(*) FILTER (WHERE {_sql_within('fp.first_purchase', 'fs', PURCHASE_WINDOW_DAYS)})
               AS c
      FROM u LEFT JOIN fp USING (user_id) GROUP BY 1)
SELECT cohort_month, CAST(n AS BIGINT) AS users, CAST(s AS BIGINT) AS signed_up_7d,
       CAST(a AS BIGINT) AS activated_14d, CAST(c AS BIGINT) AS converted_30d,
       {sql_pct('c', 'n')} AS converted_30d_pct
FROM g
"""

STAGE_LAG_BY_CHANNEL_SQL = STAGED_FEEDS_SQL + USER_FUNNEL_BASE_SQL_CTE + _FIRST_PURCHASE_SQL + """,
l AS (SELECT acquisition_channel, 'signup' AS stage, signup_date - first_seen_date AS lag
      FROM base
      UNION ALL SELECT acquisition_channel, 'activation', activation_date - signup_date FROM base
      UNION ALL SELECT b.acquisition_channel, 'purchase', fp.first_purchase - b.activation_date
      FROM base b LEFT JOIN fp ON b.user_id = fp.user_id),
r AS (SELECT acquisition_channel, stage, lag,
             row_number() OVER (PARTITION BY acquisition_channel, stage ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY acquisition_channel, stage) AS n
      FROM l WHERE lag IS NOT NULL)
SELECT acquisition_channel, stage, CAST(max(n) AS BIGINT) AS users,
       CAST(min(lag) FILTER (WHERE rn * 2 >= n) AS BIGINT) AS median_days,
       CAST(min(lag) FILTER (WHERE rn * 10 >= n * 9) AS BIGINT) AS p90_days
FROM r GROUP BY 1, 2
"""

RETENTION_AFTER_CONVERSION_SQL = STAGED_FEEDS_SQL + _FIRST_PURCHASE_SQL + f""",
b AS (SELECT user_id, year(first_purchase) * 12 + month(first_purchase) - 1 AS cm FROM fp),
sm AS (SELECT DISTINCT user_id, year(session_start) * 12 + month(session_start) - 1 AS m
       FROM stg_sessions WHERE user_id IS NOT NULL AND session_start IS NOT NULL),
lastm AS (SELECT max(m) AS last FROM sm),
c AS (SELECT cm, count(*) AS buyers FROM b GROUP BY cm),
grid AS (SELECT c.cm, c.buyers, k.k FROM c, lastm,
         LATERAL (SELECT unnest(range(0, lastm.last - c.cm + 1)) AS k) k),
a AS (SELECT b.cm, sm.m - b.cm AS k, count(*) AS retained FROM b JOIN sm USING (user_id)
      WHERE sm.m >= b.cm GROUP BY 1, 2)
SELECT printf('%04d-%02d', grid.cm // 12, grid.cm % 12 + 1) AS conversion_month,
       CAST(grid.k AS INTEGER) AS month_offset, CAST(grid.buyers AS BIGINT) AS buyers,
       CAST(coalesce(a.retained, 0) AS BIGINT) AS retained,
       {sql_pct('coalesce(a.retained, 0)', 'grid.buyers')} AS retention_pct
FROM grid LEFT JOIN a ON grid.cm = a.cm AND grid.k = a.k
"""

COHORT_ACTIVITY_RETENTION_SQL = STAGED_FEEDS_SQL + f""",
u AS (SELECT user_id, min(first_seen_date) AS fs FROM stg_users
      WHERE user_id IS NOT NULL AND first_seen_date IS NOT NULL GROUP BY 1),
uc AS (SELECT user_id, fs, year(fs) * 12 + month(fs) - 1 AS cm FROM u),
s AS (SELECT user_id, CAST(session_start AS DATE) AS sd FROM stg_sessions
      WHERE user_id IS NOT NULL AND session_start IS NOT NULL),
act AS (SELECT DISTINCT uc.user_id, uc.cm, year(s.sd) * 12 + month(s.sd) - 1 - uc.cm AS k
        FROM s JOIN uc USING (user_id) WHERE s.sd >= uc.fs),
a AS (SELECT cm, k, count(*) AS n FROM act WHERE k <= {RETENTION_MONTHS} GROUP BY 1, 2),
grid AS (SELECT cm, count(*) AS cu, unnest(range(0, {RETENTION_MONTHS} + 1)) AS k
         FROM uc GROUP BY cm)
SELECT printf('%04d-%02d', grid.cm // 12, grid.cm % 12 + 1) AS cohort_month,
       CAST(grid.k AS INTEGER) AS month_offset, CAST(grid.cu AS BIGINT) AS cohort_users,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_users,
       {sql_pct('coalesce(a.n, 0)', 'grid.cu')} AS active_pct
FROM grid LEFT JOIN a ON grid.cm = a.cm AND grid.k = a.k
"""

SIGNUP_ATTEMPT_SUMMARY_SQL = STAGED_FEEDS_SQL + """,
t AS (SELECT user_id, count(*) AS tries FROM stg_signups WHERE user_id IS NOT NULL GROUP BY 1)
SELECT s.signup_method, s.signup_status, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN t.tries >= 2 THEN s.user_id END) AS BIGINT)
         AS users_with_retry
FROM stg_signups s LEFT JOIN t ON s.user_id = t.user_id
GROUP BY 1, 2
"""

DAILY_SIGNUP_ANOMALIES_SQL = STAGED_FEEDS_SQL + f""",
d AS (SELECT signup_date, count(DISTINCT user_id) AS n FROM stg_signups
      WHERE signup_status = 'completed' AND user_id IS NOT NULL AND signup_date IS NOT NULL
      GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(signup_date), max(signup_date),
                                            INTERVAL 1 DAY)) AS DATE) AS signup_date FROM d),
x AS (SELECT days.signup_date, CAST(coalesce(d.n, 0) AS BIGINT) AS signups FROM days
      LEFT JOIN d USING (signup_date)),
w AS (SELECT signup_date, signups,
             count(signups) OVER p AS k, avg(signups) OVER p AS m, stddev_pop(signups) OVER p AS sd
      FROM x WINDOW p AS (ORDER BY signup_date ROWS BETWEEN {ANOMALY_LOOKBACK_DAYS} PRECEDING
                                                   AND 1 PRECEDING)),
y AS (SELECT signup_date, signups,
             CASE WHEN k >= {ANOMALY_LOOKBACK_DAYS} THEN m END AS trailing_mean,
             CASE WHEN k >= {ANOMALY_LOOKBACK_DAYS} THEN sd END AS trailing_std FROM w)
SELECT *, CASE WHEN trailing_std IS NOT NULL AND trailing_std <> 0
               THEN (signups - trailing_mean) / trailing_std END AS z_score,
       coalesce(abs(CASE WHEN trailing_std IS NOT NULL AND trailing_std <> 0
               THEN (signups - trailing_mean) / trailing_std END) > {ANOMALY_Z}, false) AS is_anomaly
FROM y
"""

FUNNEL_CUBE_CHANNEL_COUNTRY_DEVICE_SQL = STAGED_FEEDS_SQL + USER_FUNNEL_BASE_SQL_CTE + """
SELECT CAST((CASE WHEN GROUPING(acquisition_channel) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN GROUPING(country) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN GROUPING(device_type) = 0 THEN 1 ELSE 0 END) AS INTEGER) AS grouping_level,
       acquisition_channel, country, device_type,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(did_signup) AS BIGINT) AS signups, CAST(sum(did_activate) AS BIGINT) AS activations,
       CAST(sum(did_convert) AS BIGINT) AS converted,
       CAST(sum(pence) AS BIGINT) / CAST(100 AS DOUBLE) AS revenue
FROM base GROUP BY CUBE (acquisition_channel, country, device_type)
"""


LTV_MONTHS = 12


def channel_cohort_ltv(stg_users: DataFrame, stg_conversions: DataFrame) -> DataFrame:
    """Cumulative revenue per user of each first-seen cohort and channel, by months since.

    A user (non-NULL id and first-seen date) belongs to the month of their
    earliest first-seen date and to the channel of that row (the smallest
    channel on a tie). Purchases (refunds included, negative) count in the
    calendar month offset from the cohort month; purchases before it are
    ignored. One row per (cohort_month, acquisition_channel, month_offset)
    for offsets 0..12: cohort_users, cumulative_revenue up to that offset and
    revenue_per_user (cumulative revenue over cohort users, half-up to pence).
    Purchases are summed per (user, offset) before they meet the cohort rows.
    """
    users = (
        stg_users.where(F.col("user_id").isNotNull() & F.col("first_seen_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("first_seen_date", "acquisition_channel")).alias("f"))
        .select("user_id", _month_index(F.col("f.first_seen_date")).alias("cm"),
                F.col("f.acquisition_channel").alias("acquisition_channel"))
    )
    spend = (
        stg_conversions.where(
            F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull()
            & F.col("revenue").isNotNull()
        )
        .groupBy("user_id", _month_index(F.col("conversion_date")).alias("pm"))
        .agg(F.sum(to_pence(F.col("revenue"))).alias("p"))
    )
    keys = ["cm", "acquisition_channel"]
    per_offset = (
        spend.join(users, "user_id")
        .where((F.col("pm") >= F.col("cm")) & (F.col("pm") - F.col("cm") <= LTV_MONTHS))
        .groupBy(*keys, (F.col("pm") - F.col("cm")).alias("k"))
        .agg(F.sum("p").alias("p"))
    )
    grid = (
        users.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(LTV_MONTHS))))
    )
    # Rows are (cohort, channel, offset): at most 13 per cohort and channel.
    w = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    o = per_offset.select(F.col("cm").alias("_cm"), F.col("acquisition_channel").alias("_ch"),
                          F.col("k").alias("_k"), "p")
    # A NULL channel is a group of its own, so it must match NULL-safely.
    cond = (
        (grid["cm"] == o["_cm"]) & grid["acquisition_channel"].eqNullSafe(o["_ch"])
        & (grid["k"] == o["_k"])
    )
    out = grid.join(o, cond, "left").withColumn(
        "cum", F.sum(F.coalesce(F.col("p"), F.lit(0))).over(w)
    )
    month = F.format_string(
        "%04d-%02d", (F.col("cm") / 12).cast("int"), (F.col("cm") % 12 + 1).cast("int")
    )
    revenue = F.col("cum").cast("long") / 100.0
    return out.select(
        month.alias("cohort_month"),
        "acquisition_channel",
        F.col("k").cast("int").alias("month_offset"),
        F.col("n").cast("long").alias("cohort_users"),
        revenue.alias("cumulative_revenue"),
        money_ratio(revenue, F.col("n")).alias("revenue_per_user"),
    )


CHANNEL_COHORT_LTV_SQL = STAGED_FEEDS_SQL + f""",
u AS (SELECT user_id, arg_min(acquisition_channel, (first_seen_date, acquisition_channel))
               AS acquisition_channel,
             year(min(first_seen_date)) * 12 + month(min(first_seen_date)) - 1 AS cm
      FROM stg_users WHERE user_id IS NOT NULL AND first_seen_date IS NOT NULL GROUP BY 1),
s AS (SELECT user_id, year(conversion_date) * 12 + month(conversion_date) - 1 AS pm,
             CAST(sum(revenue * 100) AS BIGINT) AS p
      FROM stg_conversions
      WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL AND revenue IS NOT NULL
      GROUP BY 1, 2),
o AS (SELECT u.cm, u.acquisition_channel, s.pm - u.cm AS k, sum(s.p) AS p
      FROM s JOIN u USING (user_id) WHERE s.pm >= u.cm AND s.pm - u.cm <= {LTV_MONTHS}
      GROUP BY 1, 2, 3),
g AS (SELECT cm, acquisition_channel, count(*) AS n, unnest(range(0, {LTV_MONTHS} + 1)) AS k
      FROM u GROUP BY 1, 2),
c AS (SELECT g.cm, g.acquisition_channel, g.k, g.n,
             CAST(sum(coalesce(o.p, 0)) OVER (PARTITION BY g.cm, g.acquisition_channel
                                               ORDER BY g.k) AS BIGINT) AS cum
      FROM g LEFT JOIN o ON g.cm = o.cm AND g.acquisition_channel IS NOT DISTINCT FROM
                            o.acquisition_channel AND g.k = o.k)
SELECT printf('%04d-%02d', cm // 12, cm % 12 + 1) AS cohort_month, acquisition_channel,
       CAST(k AS INTEGER) AS month_offset, CAST(n AS BIGINT) AS cohort_users,
       cum / CAST(100 AS DOUBLE) AS cumulative_revenue,
       sign(cum) * ((2 * abs(cum) + n) // (2 * n)) / CAST(100 AS DOUBLE) AS revenue_per_user
FROM c
"""


ACTIVATION_WINDOW_AFTER_SIGNUP_DAYS = 14


def activation_time_to_value(stg_signups: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Per signup method: how fast completed signups reach activation.

    A user's method is that of their earliest completed signup attempt (by
    date, then attempt id); their activation is the earliest activation date
    on their user rows. One row per method: users; activated_14d, users
    activated 0 to 14 days after that signup; activated_14d_pct (half-up);
    median_days_to_activate, the lower median of the non-negative lags.
    """
    firsts = (
        stg_signups.where(
            (F.col("signup_status") == "completed") & F.col("user_id").isNotNull()
            & F.col("signup_date").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.min(F.struct("signup_date", "signup_id", "signup_method")).alias("f"))
        .select("user_id", F.col("f.signup_date").alias("sd"),
                F.col("f.signup_method").alias("signup_method"))
    )
    acts = (
        stg_users.where(F.col("user_id").isNotNull() & F.col("activation_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("activation_date").alias("ad"))
    )
    lags = firsts.join(acts, "user_id", "left").select(
        "signup_method", F.datediff("ad", "sd").alias("lag")
    )
    within = (F.col("lag") >= 0) & (F.col("lag") <= ACTIVATION_WINDOW_AFTER_SIGNUP_DAYS)
    totals = lags.groupBy("signup_method").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(within, 1)).alias("a")
    )
    counts = lags.where(F.col("lag") >= 0).groupBy("signup_method", "lag").agg(
        F.count(F.lit(1)).alias("n")
    )
    med = _lower_percentile(counts, ["signup_method"], "lag", 1, 2)
    o = med.select(F.col("signup_method").alias("_m"), F.col("v"))
    # A NULL method is a group of its own, so it must match NULL-safely.
    out = totals.join(o, totals["signup_method"].eqNullSafe(o["_m"]), "left")
    return out.select(
        "signup_method",
        F.col("users").cast("long").alias("users"),
        F.col("a").cast("long").alias("activated_14d"),
        pct(F.col("a"), F.col("users")).alias("activated_14d_pct"),
        F.col("v").cast("long").alias("median_days_to_activate"),
    )


ACTIVATION_TIME_TO_VALUE_SQL = STAGED_FEEDS_SQL + f""",
f AS (SELECT user_id, arg_min(signup_date, (signup_date, signup_id, signup_method)) AS sd,
             arg_min(signup_method, (signup_date, signup_id, signup_method)) AS signup_method
      FROM stg_signups
      WHERE signup_status = 'completed' AND user_id IS NOT NULL AND signup_date IS NOT NULL
      GROUP BY 1),
a AS (SELECT user_id, min(activation_date) AS ad FROM stg_users
      WHERE user_id IS NOT NULL AND activation_date IS NOT NULL GROUP BY 1),
l AS (SELECT f.signup_method, a.ad - f.sd AS lag FROM f LEFT JOIN a USING (user_id)),
t AS (SELECT signup_method, count(*) AS users,
             count(*) FILTER (WHERE lag BETWEEN 0 AND {ACTIVATION_WINDOW_AFTER_SIGNUP_DAYS}) AS a
      FROM l GROUP BY 1),
r AS (SELECT signup_method, lag, row_number() OVER (PARTITION BY signup_method ORDER BY lag) rn,
             count(*) OVER (PARTITION BY signup_method) AS n
      FROM l WHERE lag >= 0),
m AS (SELECT signup_method, min(lag) FILTER (WHERE rn * 2 >= n) AS v FROM r GROUP BY 1)
SELECT t.signup_method, CAST(t.users AS BIGINT) AS users, CAST(t.a AS BIGINT) AS activated_14d,
       {sql_pct('t.a', 't.users')} AS activated_14d_pct,
       CAST(m.v AS BIGINT) AS median_days_to_activate
FROM t LEFT JOIN m ON t.signup_method IS NOT DISTINCT FROM m.signup_method
"""
