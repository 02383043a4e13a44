"""Segment analysis over the per-user funnel base.

:func:`user_funnel_base` is the one wide row per user record that every
segment view reads. A *segment* is a filter on it (:func:`segment_filter`);
summaries group the segment by month, channel, country, device or plan, and
the ``top_*``/``best_*`` operators pick the leading row of a summary with a
deterministic tie rule. Everything stays distributed: only the one-row
results are small, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_text
from funnelry.functions.numbers import money_ratio, pct, pct_or_zero
from funnelry.functions.text import blank_to_empty_stripped
from funnelry.operators.marts import ROLLUP_SQL_CTE, sql_pct
from funnelry.operators.staging import STAGED_FEEDS_SQL

BASE_COLUMNS = [
    "user_id", "first_seen_date", "signup_date", "activation_date", "cohort_month",
    "acquisition_channel", "country", "device_type", "did_signup", "did_activate",
    "did_convert", "conversion_count", "total_revenue", "plan_name",
]
SEGMENT_DIMENSIONS = ("acquisition_channel", "country", "device_type", "cohort_month")
NO_CONVERSION = "No Conversion"


def user_funnel_base(dim_user: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per dim_user row with cohort month, stage flags and purchase rollup.

    Text attributes become '' when NULL and are stripped of any whitespace,
    so every user stays selectable; dates stay nullable.
    """
    r = rollup.select(
        "user_id",
        F.col("conversion_count").alias("_cc"),
        F.col("total_revenue").alias("_rev"),
        F.col("plan_name").alias("_plan"),
    )
    j = dim_user.join(r, "user_id", "left")
    plan = blank_to_empty_stripped(F.col("_plan"))
    return j.select(
        blank_to_empty_stripped(F.col("user_id")).alias("user_id"),
        "first_seen_date",
        "signup_date",
        "activation_date",
        blank_to_empty_stripped(month_text(F.col("first_seen_date"))).alias("cohort_month"),
        blank_to_empty_stripped(F.col("acquisition_channel")).alias("acquisition_channel"),
        blank_to_empty_stripped(F.col("country")).alias("country"),
        blank_to_empty_stripped(F.col("device_type")).alias("device_type"),
        F.col("signup_date").isNotNull().cast("int").alias("did_signup"),
        F.col("activation_date").isNotNull().cast("int").alias("did_activate"),
        F.coalesce(F.col("_cc") > 0, F.lit(False)).cast("int").alias("did_convert"),
        F.coalesce(F.col("_cc"), F.lit(0)).cast("long").alias("conversion_count"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("total_revenue"),
        F.when(F.col("_plan").isNull(), F.lit(NO_CONVERSION)).otherwise(plan).alias("plan_name"),
    )


def segment_options(base: DataFrame) -> DataFrame:
    """(dimension, value, position): sorted distinct values of the four filters.

    Values are distinct per dimension (bounded by the number of categories and
    months, not by rows), so the ranking window stays small.
    """
    stacked = base.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                    for d in SEGMENT_DIMENSIONS
                ]
            )
        ).alias("o")
    ).select("o.dimension", "o.value")
    distinct = stacked.distinct()
    w = Window.partitionBy("dimension").orderBy(F.col("value").asc_nulls_first())
    return distinct.select(
        "dimension", "value", F.row_number().over(w).cast("int").alias("position")
    )


def _membership(col: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def segment_filter(
    base: DataFrame,
    channels: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    devices: Sequence[str] | None = None,
    month_from: str | None = None,
    month_to: str | None = None,
) -> DataFrame:
    """Users of a segment, see :func:`selected`."""
    return base.where(selected(channels, countries, devices, month_from, month_to))


def selected(
    channels: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    devices: Sequence[str] | None = None,
    month_from: str | None = None,
    month_to: str | None = None,
) -> Column:
    """Whether a user is in a segment: three value lists ANDed with an inclusive month range.

    ``None`` means the default (every value, the full month range); an empty
    list matches nothing. Values match exactly; months compare as text.
    The predicate is plain column tests, so it reaches a stored base's scan.
    """
    cond = (
        _membership("acquisition_channel", channels)
        & _membership("country", countries)
        & _membership("device_type", devices)
    )
    if month_from is not None:
        cond = cond & (F.col("cohort_month") >= F.lit(month_from))
    if month_to is not None:
        cond = cond & (F.col("cohort_month") <= F.lit(month_to))
    return cond


def _group_totals(seg: DataFrame, key: str) -> DataFrame:
    """Per ``key``: distinct users, the three flag sums and exact revenue (pence).

    Reduced to one row per (key, user) first, so no distinct-count expansion
    and no single task holds a whole hot group.
    """
    per_user = seg.groupBy(key, "user_id").agg(
        F.sum("did_signup").alias("s"),
        F.sum("did_activate").alias("a"),
        F.sum("did_convert").alias("c"),
        F.sum(F.col("total_revenue").cast("decimal(20,2)") * 100).alias("p"),
    )
    return per_user.groupBy(key).agg(
        F.count("user_id").cast("long").alias("users"),
        F.sum("s").cast("long").alias("signups"),
        F.sum("a").cast("long").alias("activations"),
        F.sum("c").cast("long").alias("conversions"),
        (F.sum("p").cast("long") / 100.0).alias("revenue"),
    )


def segment_monthly_funnel(seg: DataFrame) -> DataFrame:
    """Cohort funnel: every stage counted in the user's first-seen month."""
    t = _group_totals(seg, "cohort_month")
    v, s, a, c = (F.col(x) for x in ("users", "signups", "activations", "conversions"))
    return t.select(
        "cohort_month",
        v.alias("total_visitors"),
        s.alias("total_signups"),
        a.alias("total_activations"),
        c.alias("total_conversions"),
        F.col("revenue").alias("total_revenue"),
        pct(s, v).alias("signup_rate_pct"),
        pct(a, v).alias("activation_rate_pct"),
        pct(c, v).alias("visitor_to_conversion_rate_pct"),
        pct(c, s).alias("signup_to_conversion_rate_pct"),
        pct(c, a).alias("activation_to_conversion_rate_pct"),
    ).orderBy("cohort_month")


def _funnel_by(seg: DataFrame, key: str) -> DataFrame:
    t = _group_totals(seg, key)
    u, s, a, c = (F.col(x) for x in ("users", "signups", "activations", "conversions"))
    return t.select(
        key,
        u.alias("total_users"),
        s.alias("total_signups"),
        a.alias("total_activations"),
        c.alias("total_converted_users"),
        F.col("revenue").alias("total_revenue"),
        pct(s, u).alias("signup_rate_pct"),
        pct(a, u).alias("activation_rate_pct"),
        pct(c, u).alias("conversion_rate_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col(key).asc())


def segment_channel_summary(seg: DataFrame) -> DataFrame:
    """Funnel and revenue per acquisition channel, revenue descending."""
    return _funnel_by(seg, "acquisition_channel")


def device_funnel_summary(seg: DataFrame) -> DataFrame:
    """Funnel and revenue per device type, revenue descending."""
    return _funnel_by(seg, "device_type")


def segment_country_summary(seg: DataFrame) -> DataFrame:
    """Counts, revenue and conversion rate per country, revenue descending."""
    t = _group_totals(seg, "country")
    return t.select(
        "country",
        F.col("users").alias("total_users"),
        F.col("signups").alias("total_signups"),
        F.col("activations").alias("total_activations"),
        F.col("conversions").alias("total_converted_users"),
        F.col("revenue").alias("total_revenue"),
        pct(F.col("conversions"), F.col("users")).alias("conversion_rate_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col("country").asc())


def segment_plan_summary(seg: DataFrame) -> DataFrame:
    """Converted users per (alphabetically first) plan, each user's whole revenue to it."""
    per_user = (
        seg.where(F.col("did_convert") == 1)
        .groupBy("plan_name", "user_id")
        .agg(F.sum(F.col("total_revenue").cast("decimal(20,2)") * 100).alias("p"))
    )
    t = per_user.groupBy("plan_name").agg(
        F.count("user_id").cast("long").alias("converted_users"),
        F.sum("p").cast("long").alias("pence"),
    )
    revenue = F.col("pence") / 100.0
    return t.select(
        "plan_name",
        "converted_users",
        revenue.alias("total_revenue"),
        money_ratio(revenue, F.col("converted_users")).alias("avg_revenue_per_converted_user"),
    ).orderBy(F.col("total_revenue").desc(), F.col("plan_name").asc())


#: Rates of a comparison: the share of the first total in the second.
COMPARED_RATES = {
    "signup_rate_pct": ("total_signups", "total_visitors"),
    "activation_rate_pct": ("total_activations", "total_visitors"),
    "signup_to_conversion_rate_pct": ("total_converted_users", "total_signups"),
    "activation_to_conversion_rate_pct": ("total_converted_users", "total_activations"),
}


def segment_comparison(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every headline figure and stage rate of two segments, and B minus A.

    One row per metric; a rate without a base is NULL, and so is its difference.
    """

    def figures(seg: DataFrame, name: str) -> DataFrame:
        head = segment_headline_kpis(seg)
        rates = {k: pct(F.col(part), F.col(whole)) for k, (part, whole) in COMPARED_RATES.items()}
        wide = head.select(*(F.col(c).cast("double").alias(c) for c in head.columns), *(r.alias(k) for k, r in rates.items()))
        return wide.unpivot([], wide.columns, "metric", name)

    both = figures(a, "segment_a").join(figures(b, "segment_b"), "metric")
    return both.withColumn("difference", F.round(F.col("segment_b") - F.col("segment_a"), 2))


def segment_headline_kpis(seg: DataFrame) -> DataFrame:
    """One row of segment totals; an empty segment gives an all-zero row."""
    per_user = seg.groupBy("user_id").agg(
        F.sum("did_signup").alias("s"),
        F.sum("did_activate").alias("a"),
        F.sum("did_convert").alias("c"),
        F.sum(F.col("total_revenue").cast("decimal(20,2)") * 100).alias("p"),
    )
    t = per_user.agg(
        F.count("user_id").cast("long").alias("v"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("s"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("a"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("c"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("p"),
    )
    revenue = F.col("p") / 100.0
    return t.select(
        F.col("v").alias("total_visitors"),
        F.col("s").alias("total_signups"),
        F.col("a").alias("total_activations"),
        F.col("c").alias("total_converted_users"),
        revenue.alias("total_revenue"),
        pct_or_zero(F.col("c"), F.col("v")).alias("visitor_to_conversion_rate"),
        F.coalesce(money_ratio(revenue, F.col("c")), F.lit(0.0)).alias(
            "avg_revenue_per_converted_user"
        ),
    )


DROPOFF_STAGES = ("visitor_to_signup", "signup_to_activation", "activation_to_conversion")


def largest_dropoff(headline: DataFrame) -> DataFrame:
    """The funnel step losing most users (difference of totals); ties go to the earliest."""
    losses = F.array(
        F.struct(F.lit(1).alias("pos"), F.lit(DROPOFF_STAGES[0]).alias("stage"),
                 (F.col("total_visitors") - F.col("total_signups")).alias("users_lost")),
        F.struct(F.lit(2).alias("pos"), F.lit(DROPOFF_STAGES[1]).alias("stage"),
                 (F.col("total_signups") - F.col("total_activations")).alias("users_lost")),
        F.struct(F.lit(3).alias("pos"), F.lit(DROPOFF_STAGES[2]).alias("stage"),
                 (F.col("total_activations") - F.col("total_converted_users")).alias("users_lost")),
    )
    # Largest loss first, then earliest position: order by (loss, -pos) and take the max.
    best = F.array_max(
        F.transform(
            losses,
            lambda x: F.struct(
                x["users_lost"].alias("l"), (-x["pos"]).alias("np"), x["stage"].alias("stage")
            ),
        )
    )
    return headline.select(
        best["stage"].alias("stage"), best["l"].cast("long").alias("users_lost")
    )


def _leader(df: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    """The first row under ``order`` (a top-1 report: the limit is the feature)."""
    return df.orderBy(*order).limit(1).select(*cols)


def top_channel(channel_summary: DataFrame) -> DataFrame:
    """Channel with most revenue; ties to the smallest channel."""
    return _leader(
        channel_summary,
        [F.col("total_revenue").desc_nulls_last(), F.col("acquisition_channel").asc()],
        ["acquisition_channel", "total_revenue", "total_converted_users"],
    )


def best_cohort_month(monthly_funnel: DataFrame) -> DataFrame:
    """Month with the highest (rounded) visitor-to-conversion rate; ties to the earliest."""
    return _leader(
        monthly_funnel,
        [F.col("visitor_to_conversion_rate_pct").desc_nulls_last(), F.col("cohort_month").asc()],
        ["cohort_month", "visitor_to_conversion_rate_pct"],
    )


def top_plan(plan_summary: DataFrame) -> DataFrame:
    """Plan with most revenue among converted users; ties to the smallest plan."""
    return _leader(
        plan_summary,
        [F.col("total_revenue").desc_nulls_last(), F.col("plan_name").asc()],
        ["plan_name", "total_revenue"],
    )


def best_country(country_summary: DataFrame) -> DataFrame:
    """Country with the highest (rounded) conversion rate; ties to the smallest country."""
    return _leader(
        country_summary,
        [F.col("conversion_rate_pct").desc_nulls_last(), F.col("country").asc()],
        ["country", "conversion_rate_pct"],
    )


USER_DETAIL_COLUMNS = [
    "cohort_month", "user_id", "acquisition_channel", "country", "device_type",
    "did_signup", "did_activate", "did_convert", "plan_name", "conversion_count",
    "total_revenue",
]


def segment_user_detail(seg: DataFrame) -> DataFrame:
    """User-level extract, by cohort month then user id; every row kept."""
    return seg.select(*USER_DETAIL_COLUMNS).orderBy("cohort_month", "user_id")


# ---------------------------------------------------------------------------
# DuckDB statements of the segment operators (default selection: every user),
# continuing the WITH list of the staging SQL.

_SQL_WS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _sql_strip(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_money_ratio(pence: str, n: str) -> str:
    return (
        f"(CASE WHEN ({n}) <> 0 THEN sign({pence}) * ((2 * abs({pence}) + ({n})) // (2 * ({n})))"
        f" / CAST(100 AS DOUBLE) END)"
    )


USER_FUNNEL_BASE_SQL_CTE = ROLLUP_SQL_CTE + f""",
base AS (
  SELECT {_sql_strip('d.user_id')} AS user_id, d.first_seen_date, d.signup_date,
         d.activation_date,
         {_sql_strip("strftime(d.first_seen_date, '%Y-%m')")} AS cohort_month,
         {_sql_strip('d.acquisition_channel')} AS acquisition_channel,
         {_sql_strip('d.country')} AS country,
         {_sql_strip('d.device_type')} AS device_type,
         CAST(d.signup_date IS NOT NULL AS INTEGER) AS did_signup,
         CAST(d.activation_date IS NOT NULL AS INTEGER) AS did_activate,
         CAST(coalesce(r.conversion_count, 0) > 0 AS INTEGER) AS did_convert,
         CAST(coalesce(r.conversion_count, 0) AS BIGINT) AS conversion_count,
         coalesce(r.total_revenue, 0.0) AS total_revenue,
         CASE WHEN r.plan_name IS NULL THEN 'No Conversion'
              ELSE {_sql_strip('r.plan_name')} END AS plan_name,
         CAST(CAST(coalesce(r.total_revenue, 0.0) AS DECIMAL(20,2)) * 100 AS BIGINT) AS pence
  FROM (SELECT DISTINCT * FROM stg_users) d LEFT JOIN rollup r ON d.user_id = r.user_id)
"""

_BASE = STAGED_FEEDS_SQL + USER_FUNNEL_BASE_SQL_CTE

USER_FUNNEL_BASE_SQL = _BASE + "SELECT * EXCLUDE (pence) FROM base"

SEGMENT_OPTIONS_SQL = _BASE + """,
o AS (SELECT DISTINCT 'acquisition_channel' AS dimension, acquisition_channel AS value FROM base
      UNION SELECT DISTINCT 'country', country FROM base
      UNION SELECT DISTINCT 'device_type', device_type FROM base
      UNION SELECT DISTINCT 'cohort_month', cohort_month FROM base)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM o
"""


def _sql_group(key: str) -> str:
    return f""",
g AS (
  SELECT {key} AS k, CAST(count(DISTINCT user_id) AS BIGINT) AS u,
         CAST(sum(did_signup) AS BIGINT) AS s, CAST(sum(did_activate) AS BIGINT) AS a,
         CAST(sum(did_convert) AS BIGINT) AS c, CAST(sum(pence) AS BIGINT) AS p
  FROM base GROUP BY {key})
"""


SEGMENT_MONTHLY_FUNNEL_SQL = _BASE + _sql_group("cohort_month") + f"""
SELECT k AS cohort_month, u AS total_visitors, s AS total_signups, a AS total_activations,
       c AS total_conversions, p / CAST(100 AS DOUBLE) AS total_revenue,
       {sql_pct('s', 'u')} AS signup_rate_pct,
       {sql_pct('a', 'u')} AS activation_rate_pct,
       {sql_pct('c', 'u')} AS visitor_to_conversion_rate_pct,
       {sql_pct('c', 's')} AS signup_to_conversion_rate_pct,
       {sql_pct('c', 'a')} AS activation_to_conversion_rate_pct
FROM g ORDER BY k
"""


def _sql_funnel_by(key: str) -> str:
    return _BASE + _sql_group(key) + f"""
SELECT k AS {key}, u AS total_users, s AS total_signups, a AS total_activations,
       c AS total_converted_users, p / CAST(100 AS DOUBLE) AS total_revenue,
       {sql_pct('s', 'u')} AS signup_rate_pct,
       {sql_pct('a', 'u')} AS activation_rate_pct,
       {sql_pct('c', 'u')} AS conversion_rate_pct
FROM g ORDER BY p DESC, k
"""


SEGMENT_CHANNEL_SUMMARY_SQL = _sql_funnel_by("acquisition_channel")
DEVICE_FUNNEL_SUMMARY_SQL = _sql_funnel_by("device_type")

SEGMENT_COUNTRY_SUMMARY_SQL = _BASE + _sql_group("country") + f"""
SELECT k AS country, u AS total_users, s AS total_signups, a AS total_activations,
       c AS total_converted_users, p / CAST(100 AS DOUBLE) AS total_revenue,
       {sql_pct('c', 'u')} AS conversion_rate_pct
FROM g ORDER BY p DESC, k
"""

SEGMENT_PLAN_SUMMARY_SQL = _BASE + f""",
g AS (SELECT plan_name, CAST(count(DISTINCT user_id) AS BIGINT) AS n,
             CAST(sum(pence) AS BIGINT) AS p
      FROM base WHERE did_convert = 1 GROUP BY plan_name)
SELECT plan_name, n AS converted_users, p / CAST(100 AS DOUBLE) AS total_revenue,
       {_sql_money_ratio('p', 'n')} AS avg_revenue_per_converted_user
FROM g ORDER BY p DESC, plan_name
"""

SEGMENT_HEADLINE_KPIS_SQL = _BASE + f""",
t AS (SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS v,
             CAST(coalesce(sum(did_signup), 0) AS BIGINT) AS s,
             CAST(coalesce(sum(did_activate), 0) AS BIGINT) AS a,
             CAST(coalesce(sum(did_convert), 0) AS BIGINT) AS c,
             CAST(coalesce(sum(pence), 0) AS BIGINT) AS p FROM base)
SELECT v AS total_visitors, s AS total_signups, a AS total_activations,
       c AS total_converted_users, p / CAST(100 AS DOUBLE) AS total_revenue,
       coalesce({sql_pct('c', 'v')}, 0.0) AS visitor_to_conversion_rate,
       coalesce({_sql_money_ratio('p', 'c')}, 0.0) AS avg_revenue_per_converted_user
FROM t
"""

SEGMENT_USER_DETAIL_SQL = _BASE + """
SELECT cohort_month, user_id, acquisition_channel, country, device_type, did_signup,
       did_activate, did_convert, plan_name, conversion_count, total_revenue
FROM base ORDER BY cohort_month, user_id
"""


def _sql_leader(summary_sql: str, order: str, cols: str) -> str:
    return f"SELECT {cols} FROM ({summary_sql}) t ORDER BY {order} LIMIT 1"


TOP_CHANNEL_SQL = _sql_leader(
    SEGMENT_CHANNEL_SUMMARY_SQL, "total_revenue DESC, acquisition_channel",
    "acquisition_channel, total_revenue, total_converted_users",
)
BEST_COHORT_MONTH_SQL = _sql_leader(
    SEGMENT_MONTHLY_FUNNEL_SQL, "visitor_to_conversion_rate_pct DESC NULLS LAST, cohort_month",
    "cohort_month, visitor_to_conversion_rate_pct",
)
TOP_PLAN_SQL = _sql_leader(
    SEGMENT_PLAN_SUMMARY_SQL, "total_revenue DESC, plan_name", "plan_name, total_revenue"
)
BEST_COUNTRY_SQL = _sql_leader(
    SEGMENT_COUNTRY_SUMMARY_SQL, "conversion_rate_pct DESC NULLS LAST, country",
    "country, conversion_rate_pct",
)
LARGEST_DROPOFF_SQL = f"""
WITH h AS ({SEGMENT_HEADLINE_KPIS_SQL}),
l AS (SELECT 1 AS pos, 'visitor_to_signup' AS stage, total_visitors - total_signups AS lost FROM h
      UNION ALL SELECT 2, 'signup_to_activation', total_signups - total_activations FROM h
      UNION ALL SELECT 3, 'activation_to_conversion', total_activations - total_converted_users
      FROM h)
SELECT stage, CAST(lost AS BIGINT) AS users_lost FROM l ORDER BY lost DESC, pos LIMIT 1
"""


def channel_conversion_lift(seg: DataFrame) -> DataFrame:
    """Each channel's conversion rate against the rest of the segment.

    Per channel: users (distinct ids with a row of that channel), converted
    (their did_convert sum) and conversion_rate_pct; the rest are the rows of
    every other channel: rest_users (distinct ids with a row of another
    channel), rest_conversion_rate_pct; lift_pct_points is the difference of
    the two rates. The rest is derived from totals minus the channel, so no
    channel is paired with other channels' rows.
    """
    per = seg.groupBy("acquisition_channel", "user_id").agg(F.sum("did_convert").alias("c"))
    per_user = per.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("k"), F.min("acquisition_channel").alias("only")
    )
    only = per_user.where(F.col("k") == 1).groupBy(
        F.col("only").alias("acquisition_channel")
    ).agg(F.count(F.lit(1)).alias("only_users"))
    chan = per.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"), F.sum("c").alias("converted")
    )
    totals = Window.partitionBy()
    all_users = per_user.agg(F.count(F.lit(1)).alias("n"))
    # One row per channel plus one totals row: a tiny table for the window.
    t = chan.join(only, "acquisition_channel", "left").select(
        "acquisition_channel", "users", "converted",
        F.coalesce(F.col("only_users"), F.lit(0)).alias("only_users"),
        F.lit(None).cast("long").alias("n"), F.lit(False).alias("_total"),
    ).unionByName(all_users.select(
        F.lit(None).cast("string").alias("acquisition_channel"),
        F.lit(0).cast("long").alias("users"), F.lit(0).cast("long").alias("converted"),
        F.lit(0).cast("long").alias("only_users"), F.col("n"), F.lit(True).alias("_total"),
    ))
    t = t.withColumn("_n", F.max("n").over(totals)).withColumn(
        "_conv", F.sum("converted").over(totals)
    ).where(~F.col("_total"))
    rest_users = F.col("_n") - F.col("only_users")
    rest_conv = F.col("_conv") - F.col("converted")
    rate = pct(F.col("converted"), F.col("users"))
    rest_rate = pct(rest_conv, rest_users)
    return t.select(
        "acquisition_channel",
        F.col("users").cast("long").alias("users"),
        F.col("converted").cast("long").alias("converted"),
        rate.alias("conversion_rate_pct"),
        rest_users.cast("long").alias("rest_users"),
        rest_rate.alias("rest_conversion_rate_pct"),
        F.round(rate - rest_rate, 2).alias("lift_pct_points"),
    )


CHANNEL_CONVERSION_LIFT_SQL = _BASE + f""",
ch AS (SELECT DISTINCT acquisition_channel FROM base),
i AS (SELECT acquisition_channel, count(DISTINCT user_id) AS users, sum(did_convert) AS conv
      FROM base GROUP BY 1),
r AS (SELECT ch.acquisition_channel, count(DISTINCT b.user_id) AS ru, sum(b.did_convert) AS rc
      FROM ch LEFT JOIN base b ON b.acquisition_channel <> ch.acquisition_channel GROUP BY 1),
x AS (SELECT i.acquisition_channel, CAST(i.users AS BIGINT) AS users,
             CAST(i.conv AS BIGINT) AS converted, CAST(r.ru AS BIGINT) AS rest_users,
             CAST(coalesce(r.rc, 0) AS BIGINT) AS rc
      FROM i JOIN r USING (acquisition_channel))
SELECT acquisition_channel, users, converted, {sql_pct('converted', 'users')} AS conversion_rate_pct,
       rest_users, {sql_pct('rc', 'rest_users')} AS rest_conversion_rate_pct,
       round({sql_pct('converted', 'users')} - {sql_pct('rc', 'rest_users')}, 2) AS lift_pct_points
FROM x
"""
