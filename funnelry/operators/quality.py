"""Data-quality audits: keys, references, rule checks, profiles and freshness.

Every audit reports counts and removes nothing. Counting is always
pre-aggregated: keys are counted per key before duplicates are counted, and
child keys are counted per key before the anti-join with the parent, so a key
that holds a third of the rows is one row by the time it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelry.functions.dates import parse_date, parse_timestamp
from funnelry.functions.text import is_blank
from funnelry.operators.events import JOURNEY_EVENTS
from funnelry.operators.staging import STAGED_FEEDS_SQL, sql_date, sql_latest, sql_timestamp
from funnelry.sources.feeds import FEEDS

#: Entity key of each feed and of its staged table.
KEYS = {
    "raw_users": ("stg_users", "user_id"),
    "raw_sessions": ("stg_sessions", "session_id"),
    "raw_events": ("stg_events", "event_id"),
    "raw_signups": ("stg_signups", "signup_id"),
    "raw_conversions": ("stg_conversions", "conversion_id"),
}

#: Product event that shows a user in a stage.
STAGE_EVENTS = {"signup_completed": "signup", "activation_completed": "activation", "purchase_completed": "purchase"}

#: Declared references: (child table, key column, parent table, parent key).
REFERENCES = (
    ("stg_sessions", "user_id", "stg_users", "user_id"),
    ("stg_events", "session_id", "stg_sessions", "session_id"),
    ("stg_events", "user_id", "stg_users", "user_id"),
    ("stg_signups", "user_id", "stg_users", "user_id"),
    ("stg_conversions", "user_id", "stg_users", "user_id"),
)


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """One row: (duplicate_keys, null_keys) of ``key`` in ``df``."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") >= 2), 1)).cast("long").alias(
            "duplicate_keys"
        ),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "null_keys"
        ),
    )


def check_primary_keys(
    delivered: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Repeated and NULL keys per feed as delivered and per staged table."""
    parts = []
    for feed, (stg, key) in KEYS.items():
        parts.append(
            key_audit(delivered[feed], key).select(
                F.lit("feed").alias("layer"), F.lit(feed).alias("table_name"),
                F.lit(key).alias("key_column"), "duplicate_keys", "null_keys",
            )
        )
    for feed, (stg, key) in KEYS.items():
        parts.append(
            key_audit(staged[stg], key).select(
                F.lit("staging").alias("layer"), F.lit(stg).alias("table_name"),
                F.lit(key).alias("key_column"), "duplicate_keys", "null_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows whose non-NULL key matches no parent key."""
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.where(F.col(parent_key).isNotNull()).select(
        F.col(parent_key).alias(key)
    ).distinct()
    return per_key.join(parents, key, "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows")
    )


def check_foreign_keys(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan child rows for each declared reference over the staged tables."""
    out = None
    for child, key, parent, pkey in REFERENCES:
        part = orphan_count(staged[child], key, staged[parent], pkey).select(
            F.lit(child).alias("child_table"), F.lit(key).alias("key_column"),
            F.lit(parent).alias("parent_table"), "orphan_rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def _nonempty(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def quality_violations(loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Every (rule, table_name, record key, record) that fails a data-quality rule.

    Rules are checked on each loaded row and its staged values; a row failing
    two rules appears under each. ``record`` is the loaded row as JSON.
    """
    def failing(feed: str, rules: list[tuple[str, Column]]) -> DataFrame:
        df = loaded[feed]
        key = FEEDS[feed].key
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
        return (
            df.select(
                F.explode(F.array_compact(arr)).alias("rule"),
                F.lit(feed).alias("table_name"),
                F.col(key).alias("record_key"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"),
            )
        )

    c = F.col
    fs, su, ac = (parse_date(c(x)) for x in ("first_seen_date", "signup_date", "activation_date"))
    users = failing("raw_users", [
        ("users_bad_date",
         (_nonempty(c("first_seen_date")) & fs.isNull())
         | (_nonempty(c("signup_date")) & su.isNull())
         | (_nonempty(c("activation_date")) & ac.isNull())),
        ("users_signup_before_first_seen", fs.isNotNull() & su.isNotNull() & (su < fs)),
    ])
    st, en = parse_timestamp(c("session_start")), parse_timestamp(c("session_end"))
    sessions = failing("raw_sessions", [
        ("sessions_bad_time",
         (_nonempty(c("session_start")) & st.isNull()) | (_nonempty(c("session_end")) & en.isNull())),
        ("sessions_end_before_start", st.isNotNull() & en.isNotNull() & (en < st)),
    ])
    name = F.lower(F.trim(c("event_name")))
    events = failing("raw_events", [
        ("events_unknown_name", name.isNull() | ~name.isin(*JOURNEY_EVENTS)),
    ])
    ctype = F.lower(F.trim(c("conversion_type")))
    revenue = c("revenue")
    conversions = failing("raw_conversions", [
        ("conversions_bad_revenue",
         revenue.isNull() | ((revenue < 0) & (ctype.isNull() | (ctype != F.lit("refund"))))),
        ("conversions_null_id", c("conversion_id").isNull()),
    ])
    return users.unionByName(sessions).unionByName(events).unionByName(conversions)


#: Every data-quality rule and the feed it checks, in report order.
QUALITY_RULES = (
    ("users_bad_date", "raw_users"),
    ("users_signup_before_first_seen", "raw_users"),
    ("sessions_bad_time", "raw_sessions"),
    ("sessions_end_before_start", "raw_sessions"),
    ("events_unknown_name", "raw_events"),
    ("conversions_bad_revenue", "raw_conversions"),
    ("conversions_null_id", "raw_conversions"),
)


def rule_counts(violations: DataFrame) -> DataFrame:
    """(rule, table_name, failing_rows) for every rule, 0 when nothing fails."""
    spark = violations.sparkSession
    rules = spark.createDataFrame(list(QUALITY_RULES), "rule string, table_name string")
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    # Seven rule names: the rule list is a fixed, tiny table.
    return rules.join(F.broadcast(counts), "rule", "left").select(
        "rule", "table_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failing_rows")
    )


def stage_source_agreement(
    stg_users: DataFrame, stg_signups: DataFrame, stg_conversions: DataFrame, stg_events: DataFrame
) -> DataFrame:
    """Users per stage and combination of sources that show them in it.

    Sources are the user record (signup and activation date), the stage's own feed
    (signup attempts, purchases) and product events. A flag is NULL where the source
    has nothing on the stage.
    """

    def seen(df: DataFrame, stage: Column, source: str) -> DataFrame:
        flags = (F.lit(name == source).alias(name) for name in ("in_user_record", "in_feed", "in_events"))
        return df.where("user_id IS NOT NULL").select("user_id", stage.alias("stage"), *flags)

    dated = F.explode(F.array_compact(F.array(
        F.when(F.col("signup_date").isNotNull(), "signup"), F.when(F.col("activation_date").isNotNull(), "activation")
    )))
    event_stage = F.create_map(*(F.lit(x) for pair in STAGE_EVENTS.items() for x in pair))[F.col("event_name")]
    rows = (
        seen(stg_users, dated, "in_user_record")
        .unionByName(seen(stg_signups, F.lit("signup"), "in_feed"))
        .unionByName(seen(stg_conversions, F.lit("purchase"), "in_feed"))
        .unionByName(seen(stg_events.where(F.col("event_name").isin(*STAGE_EVENTS)), event_stage, "in_events"))
    )
    users = rows.groupBy("stage", "user_id").agg(
        F.max("in_user_record").alias("r"), F.max("in_feed").alias("f"), F.max("in_events").alias("e")
    )
    return users.groupBy(
        "stage",
        F.when(F.col("stage") != "purchase", F.col("r")).alias("in_user_record"),
        F.when(F.col("stage") != "activation", F.col("f")).alias("in_feed"),
        F.col("e").alias("in_events"),
    ).agg(F.count("*").alias("users"))


def _total(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0)).cast("long")


def _per_column(tables: Mapping[str, DataFrame], counts: Callable[[bool], list[Column]]) -> DataFrame:
    """``table_name``, ``column_name`` and some ``counts`` of every column of some tables.

    Every column is read and reduced to its distinct values on its own, so a task
    holds values of one column at a time. The counts are aggregates over each
    ``value`` and the number ``n`` of its rows; they are told whether it is text.
    """
    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            values = df.groupBy(F.col(f.name).alias("value")).agg(F.count("*").alias("n"))
            found = values.agg(*counts(isinstance(f.dataType, T.StringType)))
            parts.append(found.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def column_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, filled values, distinct values and text length of every column of some tables.

    ``text_length`` counts code points and is NULL for columns that hold no text.
    """
    value, n = F.col("value"), F.col("n")
    return _per_column(tables, lambda text: [
        _total(n).alias("row_count"), _total(F.when(value.isNotNull(), n)).alias("filled_values"),
        F.count(value).alias("distinct_values"),
        (_total(F.length(value) * n) if text else F.max(F.lit(None).cast("long"))).alias("text_length"),
    ])


def column_null_profile(delivered: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every feed column."""
    value, n = F.col("value"), F.col("n")
    return _per_column(delivered, lambda text: [
        _total(n).alias("rows"), _total(F.when(value.isNull(), n)).alias("null_count"),
        _total(F.when(is_blank(value) if text else F.lit(False), n)).alias("blank_count"), F.count(value).alias("distinct_count"),
    ])


#: The business time column of each feed.
BUSINESS_TIME = {
    "raw_users": "first_seen_date",
    "raw_sessions": "session_start",
    "raw_events": "event_time",
    "raw_signups": "signup_date",
    "raw_conversions": "conversion_date",
}


def feed_freshness(delivered: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows, first and last delivery, newest business time and the lag."""
    out = None
    for feed, df in delivered.items():
        col = F.col(BUSINESS_TIME[feed])
        is_date = feed in ("raw_users", "raw_signups", "raw_conversions")
        t = parse_date(col).cast("timestamp") if is_date else parse_timestamp(col)
        part = df.agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.min("received_at").alias("min_received_at"),
            F.max("received_at").alias("max_received_at"),
            F.max(t).alias("max_business_time"),
        ).select(
            F.lit(feed).alias("table_name"), "rows", "min_received_at", "max_received_at",
            "max_business_time",
            F.floor(
                (F.unix_micros(F.col("max_received_at").cast("timestamp"))
                 - F.unix_micros("max_business_time")) / 1_000_000
            ).cast("long").alias("lag_seconds"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements over the delivered feeds.


def _sql_key_audit(layer: str, table: str, source: str, key: str) -> str:
    return f"""SELECT '{layer}' AS layer, '{table}' AS table_name, '{key}' AS key_column,
       CAST((SELECT count(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL
                                   GROUP BY {key} HAVING count(*) >= 2)) AS BIGINT)
         AS duplicate_keys,
       CAST((SELECT count(*) FROM {source} WHERE {key} IS NULL) AS BIGINT) AS null_keys"""


CHECK_PRIMARY_KEYS_SQL = STAGED_FEEDS_SQL + "\n" + "\nUNION ALL\n".join(
    [_sql_key_audit("feed", feed, feed, key) for feed, (_stg, key) in KEYS.items()]
    + [_sql_key_audit("staging", stg, stg, key) for _feed, (stg, key) in KEYS.items()]
)

CHECK_FOREIGN_KEYS_SQL = STAGED_FEEDS_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent}' AS parent_table,
       CAST((SELECT count(*) FROM {child} c WHERE c.{key} IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{key})) AS BIGINT) AS orphan_rows"""
    for child, key, parent, pkey in REFERENCES
)

_SQL_WS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_FEED_COLUMNS_SQL = {
    name: [(f.name, f.dataType.simpleString()) for f in feed.schema.fields]
    for name, feed in FEEDS.items()
}


def _sql_profile(feed: str, col: str, typ: str) -> str:
    blank = (
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND "
        f"regexp_replace({col}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') = '')"
        if typ == "string" else "0"
    )
    value = f"{col} + 0.0" if typ == "double" else col
    return f"""SELECT '{feed}' AS table_name, '{col}' AS column_name,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({col}) AS BIGINT) AS null_count,
       CAST({blank} AS BIGINT) AS blank_count,
       CAST(count(DISTINCT {value}) AS BIGINT) AS distinct_count
FROM {feed}"""


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _sql_profile(feed, col, typ)
    for feed, cols in _FEED_COLUMNS_SQL.items()
    for col, typ in cols
)

_BUSINESS_SQL = {
    "raw_users": sql_date("first_seen_date"),
    "raw_sessions": sql_timestamp("session_start"),
    "raw_events": sql_timestamp("event_time"),
    "raw_signups": sql_date("signup_date"),
    "raw_conversions": sql_date("conversion_date"),
}

FEED_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       min(received_at) AS min_received_at, max(received_at) AS max_received_at,
       CAST(max({expr}) AS TIMESTAMP) AS max_business_time,
       CAST(floor((epoch_us(max(received_at)) - epoch_us(CAST(max({expr}) AS TIMESTAMP)))
                  / 1000000) AS BIGINT) AS lag_seconds
FROM {feed}"""
    for feed, expr in _BUSINESS_SQL.items()
)

_RULES_SQL = f"""
WITH
loaded_users AS ({sql_latest('raw_users', 'user_id')}),
loaded_sessions AS ({sql_latest('raw_sessions', 'session_id')}),
loaded_events AS ({sql_latest('raw_events', 'event_id')}),
loaded_conversions AS ({sql_latest('raw_conversions', 'conversion_id')}),
v AS (
  SELECT 'users_bad_date' AS rule FROM loaded_users
  WHERE (coalesce(first_seen_date, '') <> '' AND {sql_date('first_seen_date')} IS NULL)
     OR (coalesce(signup_date, '') <> '' AND {sql_date('signup_date')} IS NULL)
     OR (coalesce(activation_date, '') <> '' AND {sql_date('activation_date')} IS NULL)
  UNION ALL SELECT 'users_signup_before_first_seen' FROM loaded_users
  WHERE {sql_date('signup_date')} < {sql_date('first_seen_date')}
  UNION ALL SELECT 'sessions_bad_time' FROM loaded_sessions
  WHERE (coalesce(session_start, '') <> '' AND {sql_timestamp('session_start')} IS NULL)
     OR (coalesce(session_end, '') <> '' AND {sql_timestamp('session_end')} IS NULL)
  UNION ALL SELECT 'sessions_end_before_start' FROM loaded_sessions
  WHERE {sql_timestamp('session_end')} < {sql_timestamp('session_start')}
  UNION ALL SELECT 'events_unknown_name' FROM loaded_events
  WHERE lower(trim(event_name, ' ')) IS NULL OR lower(trim(event_name, ' ')) NOT IN
        ({", ".join(f"'{n}'" for n in JOURNEY_EVENTS)})
  UNION ALL SELECT 'conversions_bad_revenue' FROM loaded_conversions
  WHERE revenue IS NULL OR (revenue < 0
        AND (lower(trim(conversion_type, ' ')) IS NULL
             OR lower(trim(conversion_type, ' ')) <> 'refund'))
  UNION ALL SELECT 'conversions_null_id' FROM loaded_conversions WHERE conversion_id IS NULL),
r(rule, table_name) AS (VALUES {", ".join(f"('{r}', '{t}')" for r, t in QUALITY_RULES)})
"""

VALIDATE_AND_QUARANTINE_SQL = _RULES_SQL + """
SELECT r.rule, r.table_name, CAST(count(v.rule) AS BIGINT) AS failing_rows
FROM r LEFT JOIN v ON r.rule = v.rule GROUP BY 1, 2
"""
