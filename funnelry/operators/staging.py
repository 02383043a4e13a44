"""Staging: clean each loaded raw table, one row out per row in.

Ids and descriptive text are space-trimmed (only U+0020; tabs and no-break
spaces stay), categorical text that is compared by value is lowercased, date
and time text is parsed by :mod:`funnelry.functions.dates`, and revenue is
rounded to pence. Nothing is dropped, merged or deduplicated, so staging is a
projection with no shuffle; it fuses into the scan's whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelry.functions.dates import parse_date, parse_timestamp
from funnelry.functions.numbers import to_money
from funnelry.functions.text import lower_trimmed, trim_spaces
from funnelry.sources.feeds import FEEDS


def stg_users(raw_users: DataFrame) -> DataFrame:
    return raw_users.select(*staged_user_columns())


def staged_user_columns() -> list:
    """The stg_users projection as columns, for reuse next to other columns."""
    c = F.col
    return [
        trim_spaces(c("user_id")).alias("user_id"),
        parse_date(c("first_seen_date")).alias("first_seen_date"),
        parse_date(c("signup_date")).alias("signup_date"),
        parse_date(c("activation_date")).alias("activation_date"),
        trim_spaces(c("acquisition_channel")).alias("acquisition_channel"),
        trim_spaces(c("country")).alias("country"),
        lower_trimmed(c("device_type")).alias("device_type"),
    ]


def stg_sessions(raw_sessions: DataFrame) -> DataFrame:
    c = F.col
    return raw_sessions.select(
        trim_spaces(c("session_id")).alias("session_id"),
        trim_spaces(c("user_id")).alias("user_id"),
        parse_timestamp(c("session_start")).alias("session_start"),
        parse_timestamp(c("session_end")).alias("session_end"),
        trim_spaces(c("traffic_source")).alias("traffic_source"),
        trim_spaces(c("landing_page")).alias("landing_page"),
        lower_trimmed(c("device_type")).alias("device_type"),
    )


def stg_events(raw_events: DataFrame) -> DataFrame:
    c = F.col
    return raw_events.select(
        trim_spaces(c("event_id")).alias("event_id"),
        trim_spaces(c("session_id")).alias("session_id"),
        trim_spaces(c("user_id")).alias("user_id"),
        parse_timestamp(c("event_time")).alias("event_time"),
        lower_trimmed(c("event_name")).alias("event_name"),
        trim_spaces(c("page_name")).alias("page_name"),
    )


def stg_signups(raw_signups: DataFrame) -> DataFrame:
    c = F.col
    return raw_signups.select(
        trim_spaces(c("signup_id")).alias("signup_id"),
        trim_spaces(c("user_id")).alias("user_id"),
        parse_date(c("signup_date")).alias("signup_date"),
        lower_trimmed(c("signup_method")).alias("signup_method"),
        lower_trimmed(c("signup_status")).alias("signup_status"),
    )


def stg_conversions(raw_conversions: DataFrame) -> DataFrame:
    c = F.col
    return raw_conversions.select(
        trim_spaces(c("conversion_id")).alias("conversion_id"),
        trim_spaces(c("user_id")).alias("user_id"),
        parse_date(c("conversion_date")).alias("conversion_date"),
        lower_trimmed(c("conversion_type")).alias("conversion_type"),
        to_money(c("revenue")).alias("revenue"),
        trim_spaces(c("plan_name")).alias("plan_name"),
    )


def stg_channel_spend(raw_channel_spend: DataFrame) -> DataFrame:
    """Acquisition cost lines; an empty campaign name is no campaign."""
    c = F.col
    return raw_channel_spend.select(
        trim_spaces(c("spend_id")).alias("spend_id"),
        parse_date(c("spend_date")).alias("spend_date"),
        trim_spaces(c("acquisition_channel")).alias("acquisition_channel"),
        F.nullif(trim_spaces(c("campaign")), F.lit("")).alias("campaign"),
        to_money(c("spend")).alias("spend"),
    )


#: Staging function per raw table, and the staged table's name.
STAGING = {
    "raw_users": ("stg_users", stg_users),
    "raw_sessions": ("stg_sessions", stg_sessions),
    "raw_events": ("stg_events", stg_events),
    "raw_signups": ("stg_signups", stg_signups),
    "raw_conversions": ("stg_conversions", stg_conversions),
}


# ---------------------------------------------------------------------------
# The same load rule and staging written as DuckDB SQL over the delivered
# feeds (registered as views raw_users ... raw_conversions). Tests run it as an
# independent statement of what the loaded and staged tables hold; query SQL
# elsewhere in the package continues this WITH list.


def sql_latest(table: str, key: str) -> str:
    feed = FEEDS[table]
    ties = "".join(
        f", {c} DESC NULLS LAST" for c in feed.value_columns if c != "received_at"
    )
    return (
        f"(SELECT DISTINCT ON ({key}) * FROM {table} WHERE {key} IS NOT NULL "
        f"ORDER BY {key}, received_at DESC{ties}) "
        f"UNION ALL (SELECT * FROM {table} WHERE {key} IS NULL)"
    )


_SQL_ISO = (
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?'"
)


def _sql_utc(col: str) -> str:
    """ISO text -> naive UTC timestamp, read as UTC whatever DuckDB's TimeZone setting."""
    zoned = (
        f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} "
        f"WHEN length({col}) = 10 THEN {col} || ' 00:00:00+00:00' "
        f"ELSE {col} || '+00:00' END"
    )
    return (
        f"CASE WHEN regexp_full_match({col}, {_SQL_ISO}) "
        f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END"
    )


def sql_date(col: str) -> str:
    return f"CAST({_sql_utc(col)} AS DATE)"


def sql_timestamp(col: str) -> str:
    return f"date_trunc('second', {_sql_utc(col)})"


def sql_trim(col: str) -> str:
    return f"trim({col}, ' ')"


def sql_lower(col: str) -> str:
    return f"lower(trim({col}, ' '))"


STAGED_FEEDS_SQL = f"""
WITH
loaded_users AS ({sql_latest('raw_users', 'user_id')}),
loaded_sessions AS ({sql_latest('raw_sessions', 'session_id')}),
loaded_events AS ({sql_latest('raw_events', 'event_id')}),
loaded_signups AS ({sql_latest('raw_signups', 'signup_id')}),
loaded_conversions AS ({sql_latest('raw_conversions', 'conversion_id')}),
stg_users AS (
  SELECT {sql_trim('user_id')} AS user_id,
         {sql_date('first_seen_date')} AS first_seen_date,
         {sql_date('signup_date')} AS signup_date,
         {sql_date('activation_date')} AS activation_date,
         {sql_trim('acquisition_channel')} AS acquisition_channel,
         {sql_trim('country')} AS country,
         {sql_lower('device_type')} AS device_type
  FROM loaded_users),
stg_sessions AS (
  SELECT {sql_trim('session_id')} AS session_id,
         {sql_trim('user_id')} AS user_id,
         {sql_timestamp('session_start')} AS session_start,
         {sql_timestamp('session_end')} AS session_end,
         {sql_trim('traffic_source')} AS traffic_source,
         {sql_trim('landing_page')} AS landing_page,
         {sql_lower('device_type')} AS device_type
  FROM loaded_sessions),
stg_events AS (
  SELECT {sql_trim('event_id')} AS event_id,
         {sql_trim('session_id')} AS session_id,
         {sql_trim('user_id')} AS user_id,
         {sql_timestamp('event_time')} AS event_time,
         {sql_lower('event_name')} AS event_name,
         {sql_trim('page_name')} AS page_name
  FROM loaded_events),
stg_signups AS (
  SELECT {sql_trim('signup_id')} AS signup_id,
         {sql_trim('user_id')} AS user_id,
         {sql_date('signup_date')} AS signup_date,
         {sql_lower('signup_method')} AS signup_method,
         {sql_lower('signup_status')} AS signup_status
  FROM loaded_signups),
stg_conversions AS (
  SELECT {sql_trim('conversion_id')} AS conversion_id,
         {sql_trim('user_id')} AS user_id,
         {sql_date('conversion_date')} AS conversion_date,
         {sql_lower('conversion_type')} AS conversion_type,
         CAST(CAST(revenue AS VARCHAR) AS DECIMAL(18,2)) AS revenue,
         {sql_trim('plan_name')} AS plan_name
  FROM loaded_conversions)
"""

STG_USERS_SQL = STAGED_FEEDS_SQL + "SELECT * FROM stg_users"
STG_SESSIONS_SQL = STAGED_FEEDS_SQL + "SELECT * FROM stg_sessions"
STG_EVENTS_SQL = STAGED_FEEDS_SQL + "SELECT * FROM stg_events"
STG_SIGNUPS_SQL = STAGED_FEEDS_SQL + "SELECT * FROM stg_signups"
STG_CONVERSIONS_SQL = STAGED_FEEDS_SQL + "SELECT * FROM stg_conversions"
