"""Purchase analyses: repeat buying, plan switches, monthly revenue, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelry.functions.dates import month_number, month_number_text, month_text
from funnelry.functions.numbers import pct, sum_money, to_pence
from funnelry.operators.marts import ROLLUP_SQL_CTE, sql_pct
from funnelry.operators.sequences import consecutive_pairs
from funnelry.operators.staging import STAGED_FEEDS_SQL


def not_refund(col: Column) -> Column:
    """True unless the staged purchase type is 'refund' (a NULL type is not a refund)."""
    return col.isNull() | (col != F.lit("refund"))


def repeat_purchase_summary(rollup: DataFrame) -> DataFrame:
    """Buyers by number of purchases, their revenue and share of all buyers."""
    buyers = rollup.where(F.col("user_id").isNotNull() & (F.col("conversion_count") > 0))
    g = buyers.groupBy(F.col("conversion_count").alias("purchases")).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(to_pence(F.col("total_revenue"))), F.lit(0)).alias("pence"),
    )
    # One row per distinct purchase count: the total over them is a tiny window.
    total = F.sum("users").over(Window.partitionBy())
    return g.select(
        F.col("purchases").cast("long").alias("purchases"),
        F.col("users").cast("long").alias("users"),
        (F.col("pence") / 100.0).alias("total_revenue"),
        pct(F.col("users"), total).alias("share_of_buyers_pct"),
    )


def monthly_revenue_movement(stg_conversions: DataFrame) -> DataFrame:
    """Each month's change in revenue by new, returning, growing, shrinking and lost customers.

    A customer's months with a total of zero or less count as months without
    revenue. Every calendar month from the first to the last with revenue has a
    row. A window over one customer holds at most one row per calendar month.
    """
    paid = (
        stg_conversions.where("user_id IS NOT NULL AND conversion_date IS NOT NULL")
        .groupBy("user_id", month_number(F.col("conversion_date")).alias("month"))
        .agg(F.sum(to_pence(F.col("revenue"))).alias("now")).where("now > 0")
    )
    by_month = Window.partitionBy("user_id").orderBy("month")
    steps = paid.select(
        "month", "now", F.lag("month").over(by_month).alias("last_month"), F.lag("now").over(by_month).alias("before"),
        F.lead("month").over(by_month).alias("next_month"),
    )
    change = F.col("now") - F.col("before")
    stayed = F.col("last_month") == F.col("month") - 1
    zero = F.lit(0).cast("long")

    def when(condition: Column, amount: Column) -> Column:
        return F.when(condition, amount).otherwise(zero)

    moves = {
        "new": when(F.col("last_month").isNull(), F.col("now")),
        "returning": when(~stayed, F.col("now")),
        "expansion": when(stayed & (change > 0), change),
        "contraction": when(stayed & (change < 0), -change),
        "closing": F.col("now"),
    }
    present = steps.select("month", *(c.alias(n) for n, c in moves.items()), zero.alias("lost"), zero.alias("lost_users"))
    lost = steps.where("next_month IS NULL OR next_month > month + 1").select(
        (F.col("month") + 1).alias("month"), *(zero.alias(n) for n in moves), F.col("now").alias("lost"),
        F.lit(1).cast("long").alias("lost_users"),
    )
    totals = present.unionByName(lost).groupBy("month").agg(*(F.sum(c).alias(c) for c in present.columns[1:]))
    calendar = paid.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(F.explode(F.sequence("a", "b")).alias("month"))
    whole = calendar.join(totals, "month", "left").na.fill(0)
    # What is there now, less what came, plus what went, is what was there before.
    opening = F.expr("closing - new - returning - expansion + contraction + lost")
    return whole.select(
        month_number_text(F.col("month")).alias("revenue_month"),
        (opening / 100.0).alias("opening_revenue"),
        *((F.col(n) / 100.0).alias(f"{n}_revenue") for n in ("new", "returning", "expansion", "contraction", "lost", "closing")),
        "lost_users",
    )


def plan_switch_transitions(stg_conversions: DataFrame) -> DataFrame:
    """Plan-to-plan moves between a buyer's consecutive non-refund purchases."""
    p = stg_conversions.where(
        F.col("user_id").isNotNull()
        & F.col("conversion_date").isNotNull()
        & F.col("plan_name").isNotNull()
        & not_refund(F.col("conversion_type"))
    ).select(
        "user_id",
        "plan_name",
        "conversion_date",
        # NULL purchase ids order last; the plan breaks any remaining tie.
        F.col("conversion_id").isNull().alias("_id_null"),
        F.coalesce(F.col("conversion_id"), F.lit("")).alias("_id"),
    )
    pairs = consecutive_pairs(
        p,
        "user_id",
        F.col("conversion_date"),
        ["conversion_date", "_id_null", "_id", "plan_name"],
        "plan_name",
    )
    per_user = pairs.groupBy("from_value", "to_value", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(
        F.col("from_value").alias("from_plan"), F.col("to_value").alias("to_plan")
    ).agg(
        F.sum("n").cast("long").alias("transitions"),
        F.count(F.lit(1)).cast("long").alias("users"),
    )


def monthly_revenue_by_plan(stg_conversions: DataFrame) -> DataFrame:
    """Revenue, purchases and buyers per purchase month, plan and purchase type."""
    return stg_conversions.groupBy(
        month_text(F.col("conversion_date")).alias("revenue_month"), "plan_name", "conversion_type"
    ).agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.count_distinct("user_id").cast("long").alias("buyers"),
        sum_money(F.col("revenue")).alias("revenue"),
    )


def revenue_reconciliation(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Revenue totals of several reports side by side, each against the first.

    ``sources`` is a list of (name, DataFrame, revenue column); the first is
    the baseline total (staged purchases). Every input is reduced to one row
    before the union, so the final window sees one row per source.
    """
    parts = None
    for pos, (name, df, col) in enumerate(sources):
        one = df.agg(F.coalesce(F.sum(to_pence(F.col(col))), F.lit(0)).alias("pence")).select(
            F.lit(pos).alias("pos"), F.lit(name).alias("source"), "pence"
        )
        parts = one if parts is None else parts.unionByName(one)
    base = F.max(F.when(F.col("pos") == 0, F.col("pence"))).over(Window.partitionBy())
    return parts.select(
        "source",
        (F.col("pence") / 100.0).alias("total_revenue"),
        ((F.col("pence") - base) / 100.0).alias("difference"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements over the delivered feeds.

_NOT_REFUND = "(conversion_type IS NULL OR conversion_type <> 'refund')"

REPEAT_PURCHASE_SUMMARY_SQL = STAGED_FEEDS_SQL + ROLLUP_SQL_CTE + f""",
b AS (SELECT * FROM rollup WHERE user_id IS NOT NULL AND conversion_count > 0),
g AS (SELECT conversion_count AS purchases, count(*) AS users,
             coalesce(sum(CAST(total_revenue AS DECIMAL(20,2))), 0) AS r
      FROM b GROUP BY 1)
SELECT CAST(purchases AS BIGINT) AS purchases, CAST(users AS BIGINT) AS users,
       CAST(r AS DOUBLE) AS total_revenue,
       {sql_pct('users', '(SELECT count(*) FROM b)')} AS share_of_buyers_pct
FROM g
"""

PLAN_SWITCH_TRANSITIONS_SQL = STAGED_FEEDS_SQL + f""",
p AS (SELECT user_id, plan_name,
             lead(plan_name) OVER (PARTITION BY user_id
                                   ORDER BY conversion_date, conversion_id NULLS LAST,
                                            plan_name) AS nxt,
             lead(1) OVER (PARTITION BY user_id
                           ORDER BY conversion_date, conversion_id NULLS LAST, plan_name) AS has
      FROM stg_conversions
      WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL AND plan_name IS NOT NULL
        AND {_NOT_REFUND})
SELECT plan_name AS from_plan, nxt AS to_plan, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM p WHERE has IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_REVENUE_BY_PLAN_SQL = STAGED_FEEDS_SQL + """
SELECT strftime(conversion_date, '%Y-%m') AS revenue_month, plan_name, conversion_type,
       CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(sum(revenue) AS DOUBLE) AS revenue
FROM stg_conversions GROUP BY 1, 2, 3
"""
