"""User record history: the current record per user and its change history.

Both read every delivered user row, staged as in stg_users and keyed by the
trimmed user id, so late or repeated deliveries are resolved by delivery time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.operators.sequences import with_neighbours
from funnelry.operators.staging import (
    sql_date,
    sql_lower,
    sql_trim,
    staged_user_columns,
)

VALUE_COLUMNS = [
    "first_seen_date", "signup_date", "activation_date", "acquisition_channel", "country",
    "device_type",
]


def _staged_deliveries(raw_users: DataFrame) -> DataFrame:
    """Staged user rows with the raw id and delivery time alongside; NULL ids dropped."""
    return raw_users.select(
        *staged_user_columns(), F.col("user_id").alias("_raw_id"), "received_at"
    ).where(F.col("user_id").isNotNull())


def latest_user_records(raw_users: DataFrame) -> DataFrame:
    """Per trimmed user id, the staged values of the latest delivered record.

    Latest ``received_at`` wins; ties go to the smallest raw id (so ' U1'
    beats 'U1'), then to the smallest staged values, NULLs first. One
    aggregation with map-side combining, so arrival order and batching do not
    matter and a user with many deliveries is combined before the shuffle.
    """
    pick = F.struct(
        (-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("r"),
        F.col("_raw_id"),
        *[F.col(c) for c in VALUE_COLUMNS],
        F.col("received_at"),
    )
    return (
        _staged_deliveries(raw_users)
        .groupBy("user_id")
        .agg(F.min(pick).alias("k"))
        .select("user_id", *[F.col(f"k.{c}").alias(c) for c in VALUE_COLUMNS], "k.received_at")
    )


def user_record_history(raw_users: DataFrame) -> DataFrame:
    """One row per distinct successive version of each user record, with validity.

    Deliveries are ordered by ``received_at`` then by the staged values; a
    version starts where the six values change (NULLs equal). Ordering runs
    within (user, delivery day) slices, see :func:`with_neighbours`.
    """
    d = _staged_deliveries(raw_users).select("user_id", *VALUE_COLUMNS, "received_at")
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    order = [F.col("received_at"), *[F.col(c) for c in VALUE_COLUMNS]]
    day = F.to_date("received_at")
    marked = with_neighbours(d, "user_id", day, order, values)
    starts = marked.where(~F.col("_has_prev") | ~F.col("_prev").eqNullSafe(values)).select(
        "user_id", *VALUE_COLUMNS, F.col("received_at").alias("valid_from")
    )
    nxt = with_neighbours(
        starts, "user_id", F.to_date("valid_from"),
        [F.col("valid_from"), *[F.col(c) for c in VALUE_COLUMNS]], F.col("valid_from"),
    )
    return nxt.select(
        "user_id", *VALUE_COLUMNS, "valid_from",
        F.when(F.col("_has_next"), F.col("_next")).alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements over the delivered feed.

_STAGED_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT {sql_trim('user_id')} AS user_id, user_id AS raw_id, received_at,
         {sql_date('first_seen_date')} AS first_seen_date,
         {sql_date('signup_date')} AS signup_date,
         {sql_date('activation_date')} AS activation_date,
         {sql_trim('acquisition_channel')} AS acquisition_channel,
         {sql_trim('country')} AS country,
         {sql_lower('device_type')} AS device_type
  FROM raw_users WHERE user_id IS NOT NULL)
"""

_VALUE_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in VALUE_COLUMNS)

LATEST_USER_RECORDS_SQL = _STAGED_DELIVERIES_SQL + f"""
SELECT user_id, {", ".join(VALUE_COLUMNS)}, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY received_at DESC, raw_id, {_VALUE_ORDER_SQL}) AS rn
  FROM d) WHERE rn = 1
"""

USER_RECORD_HISTORY_SQL = _STAGED_DELIVERIES_SQL + f""",
o AS (SELECT user_id, {", ".join(VALUE_COLUMNS)}, received_at,
             lag(struct_pack({", ".join(VALUE_COLUMNS)})) OVER w AS prev,
             lag(1) OVER w AS has_prev
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY received_at, {_VALUE_ORDER_SQL})),
s AS (SELECT user_id, {", ".join(VALUE_COLUMNS)}, received_at AS valid_from FROM o
      WHERE has_prev IS NULL OR prev IS DISTINCT FROM struct_pack({", ".join(VALUE_COLUMNS)}))
SELECT user_id, {", ".join(VALUE_COLUMNS)}, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY user_id ORDER BY valid_from, {_VALUE_ORDER_SQL})
"""
