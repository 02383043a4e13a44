"""The five KPI queries read by the reporting job.

Three are ordered reads of stored marts; the business summary and revenue by
plan aggregate on their own. Sorting happens here, not in the marts, because
stored order does not survive a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.functions.numbers import mean_money, pct, sum_money
from funnelry.operators.marts import (
    FCT_CHANNEL_PERFORMANCE_SQL,
    ROLLUP_SQL_CTE,
    sql_pct,
)
from funnelry.operators.staging import STAGED_FEEDS_SQL


def kpi_monthly_funnel(fct_funnel_monthly: DataFrame) -> DataFrame:
    """Every monthly funnel column, month ascending with a NULL month first."""
    return fct_funnel_monthly.orderBy(F.col("funnel_month").asc_nulls_first())


def kpi_business_summary(dim_user: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row: users, signups, activations, converted users, revenue, conversion rate.

    Each dim_user row joins its user's single rollup row, so a repeat buyer
    never multiplies signups. Exactly one row, also on empty input.
    """
    per_user = (
        dim_user.join(
            rollup.select("user_id", F.lit(True).alias("bought"), "total_revenue"),
            "user_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.count("signup_date").alias("signups"),
            F.count("activation_date").alias("activations"),
            F.max("bought").alias("bought"),
            F.sum(F.col("total_revenue").cast("decimal(20,2)") * 100).alias("pence"),
        )
    )
    total = per_user.agg(
        F.count("user_id").alias("total_users"),
        F.sum("signups").alias("total_signups"),
        F.sum("activations").alias("total_activations"),
        F.count(F.when(F.col("user_id").isNotNull() & F.col("bought"), 1)).alias(
            "total_converted_users"
        ),
        F.sum("pence").alias("pence"),
    )
    u = F.col("total_users").cast("long")
    conv = F.col("total_converted_users").cast("long")
    return total.select(
        u.alias("total_users"),
        F.coalesce(F.col("total_signups"), F.lit(0)).cast("long").alias("total_signups"),
        F.coalesce(F.col("total_activations"), F.lit(0)).cast("long").alias("total_activations"),
        conv.alias("total_converted_users"),
        (F.coalesce(F.col("pence"), F.lit(0)).cast("long") / 100.0).alias("total_revenue"),
        pct(conv, u).alias("visitor_to_conversion_rate_pct"),
    )


def kpi_channel_performance(fct_channel_performance: DataFrame) -> DataFrame:
    """Channel performance, revenue descending, ties by channel (NULL first)."""
    return fct_channel_performance.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("acquisition_channel").asc_nulls_first()
    )


def kpi_revenue_by_plan(stg_conversions: DataFrame) -> DataFrame:
    """Revenue per plan, each purchase credited to its own plan, with the mean amount."""
    return (
        stg_conversions.groupBy("plan_name")
        .agg(
            F.count_distinct("user_id").cast("long").alias("converted_users"),
            sum_money(F.col("revenue")).alias("total_revenue"),
            mean_money(F.col("revenue")).alias("avg_revenue_per_conversion"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("plan_name").asc_nulls_first())
    )


def kpi_cohort_performance(fct_conversion_cohorts: DataFrame) -> DataFrame:
    """Conversion cohorts by month, then channel, NULLs first."""
    return fct_conversion_cohorts.orderBy(
        F.col("cohort_month").asc_nulls_first(), F.col("acquisition_channel").asc_nulls_first()
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the two KPIs that aggregate on their own.

KPI_BUSINESS_SUMMARY_SQL = STAGED_FEEDS_SQL + ROLLUP_SQL_CTE + f""",
d AS (SELECT DISTINCT * FROM stg_users),
t AS (
  SELECT CAST(count(DISTINCT d.user_id) AS BIGINT) AS tu,
         CAST(count(d.signup_date) AS BIGINT) AS ts,
         CAST(count(d.activation_date) AS BIGINT) AS ta,
         CAST(count(DISTINCT CASE WHEN r.user_id IS NOT NULL THEN d.user_id END) AS BIGINT) AS tc,
         CAST(coalesce(sum(CAST(r.total_revenue AS DECIMAL(20,2))), 0) AS DOUBLE) AS rev
  FROM d LEFT JOIN rollup r ON d.user_id = r.user_id)
SELECT tu AS total_users, ts AS total_signups, ta AS total_activations,
       tc AS total_converted_users, rev AS total_revenue,
       {sql_pct('tc', 'tu')} AS visitor_to_conversion_rate_pct
FROM t
"""

KPI_REVENUE_BY_PLAN_SQL = STAGED_FEEDS_SQL + """
SELECT plan_name,
       CAST(count(DISTINCT user_id) AS BIGINT) AS converted_users,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CASE WHEN count(revenue) > 0 THEN
         sign(sum(revenue * 100)) *
         ((2 * abs(CAST(sum(revenue * 100) AS BIGINT)) + count(revenue)) // (2 * count(revenue)))
         / CAST(100 AS DOUBLE) END AS avg_revenue_per_conversion
FROM stg_conversions
GROUP BY plan_name
ORDER BY total_revenue DESC NULLS LAST, plan_name ASC NULLS FIRST
"""

KPI_CHANNEL_PERFORMANCE_SQL = (
    FCT_CHANNEL_PERFORMANCE_SQL.rstrip()
    + "\nORDER BY total_revenue DESC NULLS LAST, acquisition_channel ASC NULLS FIRST\n"
)
