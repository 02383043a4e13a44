"""Warehouse jobs: load feeds, rebuild layers, run the KPI report and segment views.

Jobs run actions and write tables; each returns a small report DataFrame
computed by Spark from what it stored. A job publishes its tables together when
all are written, so a missing feed, a missing column, a key clash or a lost
session leaves the warehouse exactly as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelry.operators import automation, kpis, marts, quality, reports, segments, staging
from funnelry.operators.staging import STAGED_FEEDS_SQL
from funnelry.plans.layers import MART_TABLES, STAGING_TABLES, Layers, StoredLayers
from funnelry.session import materialize, use_utc
from funnelry.sources import feeds as feedmod
from funnelry.sources.warehouse import MART, QUARANTINE, RAW, REPORT, STAGING, Warehouse


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_count(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the labels as literal columns and the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


# -- raw layer -------------------------------------------------------------
def _check_presence(delivered: Mapping[str, DataFrame]) -> None:
    missing = [n for n in feedmod.FEED_NAMES if n not in delivered]
    if missing:
        raise feedmod.FeedError(f"missing feed(s): {', '.join(missing)}")


def check_feeds(delivered: Mapping[str, DataFrame]) -> None:
    """Raise :class:`FeedError` unless all five feeds are present and free of key clashes."""
    _check_presence(delivered)
    for name in feedmod.FEED_NAMES:
        clash = feedmod.key_clashes(delivered[name], feedmod.FEEDS[name]).limit(1).collect()
        if clash:
            key = feedmod.FEEDS[name].key
            raise feedmod.FeedError(
                f"{name}: two different rows share {key}={clash[0][0]!r} at the latest delivery"
            )


def reload_raw_feeds(
    spark: SparkSession, delivered: Mapping[str, DataFrame], wh: Warehouse
) -> DataFrame:
    """Replace the five raw tables with the feeds under the load rule.

    Returns (table_name, rows_read, rows_loaded, null_key_rows). Running it
    twice over the same feeds stores the same tables.
    """
    use_utc(spark)
    _check_presence(delivered)
    with wh.build():
        try:
            for name in feedmod.FEED_NAMES:
                wh.write(feedmod.load_checked(delivered[name], feedmod.FEEDS[name]), RAW, name)
        except Exception:
            check_feeds(delivered)  # names the key if a clash was the reason
            raise
    parts = []
    for name in feedmod.FEED_NAMES:
        key = feedmod.FEEDS[name].key
        parts.append(delivered[name].select(
            F.lit(name).alias("table_name"), F.lit(1).alias("r"), F.lit(0).alias("l"),
            F.lit(0).alias("k"),
        ))
        parts.append(wh.read(RAW, name).select(
            F.lit(name).alias("table_name"), F.lit(0).alias("r"), F.lit(1).alias("l"),
            F.col(key).isNull().cast("int").alias("k"),
        ))
    return _union(parts).groupBy("table_name").agg(
        F.sum("r").cast("long").alias("rows_read"),
        F.sum("l").cast("long").alias("rows_loaded"),
        F.sum("k").cast("long").alias("null_key_rows"),
    )


# -- staging and marts --------------------------------------------------------
def materialize_staging(wh: Warehouse) -> DataFrame:
    """Rebuild the five staging tables from the stored raw tables."""
    use_utc(wh.spark)
    with wh.build():
        for raw_name, (stg_name, fn) in staging.STAGING.items():
            wh.write(fn(wh.read(RAW, raw_name)), STAGING, stg_name)
    return _union([
        _row_count(wh.read(STAGING, n), table_name=n) for n in STAGING_TABLES
    ]).select("table_name", "row_count")


def materialize_marts(wh: Warehouse) -> DataFrame:
    """Rebuild the five marts from the stored staging tables."""
    use_utc(wh.spark)
    stg = {n: wh.read(STAGING, n) for n in STAGING_TABLES}
    rollup = marts.user_conversion_rollup(stg["stg_conversions"])
    built = {
        "dim_user": marts.dim_user(stg["stg_users"]),
        "dim_channel": marts.dim_channel(stg["stg_users"]),
        "fct_funnel_monthly": marts.fct_funnel_monthly(
            stg["stg_users"], stg["stg_signups"], stg["stg_conversions"]
        ),
        "fct_channel_performance": marts.fct_channel_performance(stg["stg_users"], rollup),
        "fct_conversion_cohorts": marts.fct_conversion_cohorts(
            stg["stg_users"], stg["stg_signups"], stg["stg_conversions"]
        ),
    }
    with wh.build():
        for name in MART_TABLES:
            wh.write(built[name], MART, name)
    return _union([_row_count(wh.read(MART, n), table_name=n) for n in MART_TABLES]).select(
        "table_name", "row_count"
    )


def table_row_counts(wh: Warehouse) -> DataFrame:
    """(layer, table_name, row_count) of the fifteen stored warehouse tables."""
    parts = [_row_count(wh.read(RAW, n), layer="raw", table_name=n) for n in feedmod.FEED_NAMES]
    parts += [_row_count(wh.read(STAGING, n), layer="staging", table_name=n)
              for n in STAGING_TABLES]
    parts += [_row_count(wh.read(MART, n), layer="mart", table_name=n) for n in MART_TABLES]
    return _union(parts).select("layer", "table_name", "row_count")


def build_warehouse(
    spark: SparkSession, delivered: Mapping[str, DataFrame], wh: Warehouse, inputs: str | None = None
) -> DataFrame:
    """Feeds -> raw -> staging -> marts in one run; the row counts of all fifteen tables.

    ``inputs`` is stored with the tables and tells later jobs what they were built from.
    """
    with wh.build(inputs):
        reload_raw_feeds(spark, delivered, wh)
        materialize_staging(wh)
        materialize_marts(wh)
    return table_row_counts(wh)


def _layer_tables() -> list[tuple[str, str]]:
    """Layer and name of the fifteen tables that a build stores."""
    return [(RAW, n) for n in feedmod.FEED_NAMES] + [(STAGING, n) for n in STAGING_TABLES] + [(MART, n) for n in MART_TABLES]


def clean_up_warehouse(wh: Warehouse) -> DataFrame:
    """Free what replaced builds still occupy and report the storage of each table.

    Returns (layer, table_name, row_count, bytes_before, bytes_after) of the
    fifteen tables. Versions that an open warehouse object has read stay.
    """
    before = materialize(wh.stored_bytes().withColumnRenamed("bytes", "bytes_before"))
    wh.clean_up()
    after = materialize(wh.stored_bytes().withColumnRenamed("bytes", "bytes_after"))
    return table_row_counts(wh).join(before, ["layer", "table_name"]).join(after, ["layer", "table_name"])


#: Tasks over which the rows of one key are spread in :func:`without`.
SPREAD = 32


def without(rows: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in ``gone``, a table of one column.

    One key may hold a large share of the rows. They are dealt to many tasks by
    their content, and each of these gets the keys that go.
    """
    dealt = gone.select(F.col(gone.columns[0]).alias("_gone"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")
    return rows.join(dealt, (key == F.col("_gone")) & (part == F.col("_part")), "left_anti")


def erase_user_data(wh: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Erase users from all stored layers; (layer, table_name, rows_before, rows_after).

    ``user_ids`` has one column of ids, compared without surrounding spaces. Their
    rows go from the five raw tables, and so do events without a user in a session
    that goes. Staging and marts are rebuilt from what is left and published
    together with it. All other stored tables (reports, extracts, quarantine)
    are dropped, as they may name erased users; run their jobs again. The replaced
    versions are removed if this application wrote them and no open warehouse
    object has read them; those of earlier applications have to be deleted by hand.
    """
    use_utc(wh.spark)
    before = materialize(table_row_counts(wh).withColumnRenamed("row_count", "rows_before"))
    trimmed = lambda c: F.trim(F.col(c))
    erased = materialize(user_ids.select(F.trim(F.col(user_ids.columns[0])).alias("erased")).where("erased IS NOT NULL").distinct())
    sessions = wh.read(RAW, "raw_sessions")
    gone = sessions.join(erased, trimmed("user_id") == erased["erased"], "left_semi").select(trimmed("session_id").alias("gone")).distinct()
    with wh.build():
        for name in feedmod.FEED_NAMES:
            rows, no_user = wh.read(RAW, name), F.coalesce(trimmed("user_id"), F.lit("")) == ""
            left = without(rows.where(~no_user), trimmed("user_id"), erased)
            # Only a blank id can name rows without a user.
            blank = F.broadcast(erased.where("erased = ''"))
            unowned = rows.where(no_user).join(blank, trimmed("user_id") == F.col("erased"), "left_anti")
            if name == "raw_events":
                unowned = without(unowned, trimmed("session_id"), gone)
            wh.write(left.unionByName(unowned), RAW, name)
        materialize_staging(wh)
        materialize_marts(wh)
        for layer, name in wh.tables():
            if (layer, name) not in _layer_tables():
                wh.drop(layer, name)
    wh.close()
    wh.clean_up()
    after = table_row_counts(wh).withColumnRenamed("row_count", "rows_after")
    return before.join(after, ["layer", "table_name"])


def build_warehouse_from_csv(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Build all layers from feeds delivered as CSV and report what each raw column holds.

    A missing feed or column is refused before anything is stored.
    """
    use_utc(spark)
    build_warehouse(spark, feedmod.read_csv_feeds(spark, folder), wh)
    return quality.column_contents({n: wh.read(RAW, n) for n in feedmod.FEED_NAMES})


def is_built(wh: Warehouse) -> bool:
    return all(wh.exists(MART, n) for n in MART_TABLES) and all(
        wh.exists(STAGING, n) for n in STAGING_TABLES
    ) and all(wh.exists(RAW, n) for n in feedmod.FEED_NAMES)


# -- KPI report -------------------------------------------------------------
KPI_QUERIES = (
    "kpi_monthly_funnel", "kpi_business_summary", "kpi_channel_performance",
    "kpi_revenue_by_plan", "kpi_cohort_performance",
)


def kpi_report(wh: Warehouse) -> DataFrame:
    """Run the five KPI queries in order over the stored warehouse and write each.

    A failing query raises and ends the job; results written before it stay.
    """
    use_utc(wh.spark)
    lay = StoredLayers(wh)
    build = {
        "kpi_monthly_funnel": lambda: kpis.kpi_monthly_funnel(lay.fct_funnel_monthly),
        "kpi_business_summary": lambda: kpis.kpi_business_summary(lay.dim_user, lay.rollup),
        "kpi_channel_performance": lambda: kpis.kpi_channel_performance(
            lay.fct_channel_performance),
        "kpi_revenue_by_plan": lambda: kpis.kpi_revenue_by_plan(lay.stg_conversions),
        "kpi_cohort_performance": lambda: kpis.kpi_cohort_performance(lay.fct_conversion_cohorts),
    }
    for name in KPI_QUERIES:
        wh.write(build[name](), REPORT, f"kpi/{name}")
    return _union([
        _row_count(wh.read(REPORT, f"kpi/{n}"), query_name=n) for n in KPI_QUERIES
    ]).select("query_name", "row_count")


# -- automated traffic -----------------------------------------------------
def separate_automated_traffic(wh: Warehouse) -> DataFrame:
    """Store the events of people as a table of their own and report the automated accounts."""
    use_utc(wh.spark)
    events = wh.read(STAGING, "stg_events")
    with wh.build():
        wh.write(automation.automated_accounts(events), REPORT, "traffic/automated_accounts")
        found = wh.read(REPORT, "traffic/automated_accounts")
        wh.write(automation.events_of_people(events, found), REPORT, "traffic/events_of_people")
    return found


# -- data quality -----------------------------------------------------------
def validate_and_quarantine(wh: Warehouse) -> DataFrame:
    """Check stored raw rows against the quality rules and write failing rows to quarantine.

    Raw and staging tables are only read. Returns (rule, table_name, failing_rows).
    """
    use_utc(wh.spark)
    loaded = {n: wh.read(RAW, n) for n in feedmod.FEED_NAMES}
    wh.write(quality.quality_violations(loaded), QUARANTINE, "violations", partition_by=["rule"])
    return quality.rule_counts(wh.read(QUARANTINE, "violations"))


# -- segment view -----------------------------------------------------------
def segment_dashboard_refresh(
    wh: Warehouse,
    channels=None,
    countries=None,
    devices=None,
    month_from=None,
    month_to=None,
) -> DataFrame:
    """Build and store the user base, apply a selection and write every segment output.

    Returns the selection's headline row. An empty selection writes empty
    tables and an all-zero headline instead of failing.
    """
    use_utc(wh.spark)
    lay = StoredLayers(wh)
    wh.write(lay.user_funnel_base, MART, "user_funnel_base")
    base = wh.read(MART, "user_funnel_base")
    seg = segments.segment_filter(base, channels, countries, devices, month_from, month_to)
    monthly = segments.segment_monthly_funnel(seg)
    channel = segments.segment_channel_summary(seg)
    country = segments.segment_country_summary(seg)
    plan = segments.segment_plan_summary(seg)
    headline = segments.segment_headline_kpis(seg)
    out = {
        "segment_monthly_funnel": monthly,
        "segment_channel_summary": channel,
        "segment_country_summary": country,
        "segment_plan_summary": plan,
        "segment_headline_kpis": headline,
        "report_series": reports.report_series(monthly, channel, plan, country),
        "report_insights": reports.report_insights(
            segments.top_channel(channel), segments.best_cohort_month(monthly),
            segments.top_plan(plan), segments.largest_dropoff(headline),
            segments.best_country(country),
        ),
        "segment_user_detail": segments.segment_user_detail(seg),
    }
    with wh.build():
        for name, df in out.items():
            wh.write(df, REPORT, f"segment/{name}")
        for name in ("segment_monthly_funnel", "segment_channel_summary", "segment_country_summary",
                     "segment_plan_summary", "segment_user_detail"):
            wh.write(reports.export_formatted(wh.read(REPORT, f"segment/{name}")), REPORT,
                     f"export/{name}")
    return wh.read(REPORT, "segment/segment_headline_kpis")


def write_user_detail(seg: DataFrame, wh: Warehouse) -> str:
    """Write a segment's user-level extract as a folder of files, ordered for export."""
    return wh.write(segments.segment_user_detail(seg), REPORT, "extract/segment_user_detail")


def layers_for(wh: Warehouse) -> Layers:
    return StoredLayers(wh)


# ---------------------------------------------------------------------------
# DuckDB statements of the job reports over the delivered feeds.


def _sql_counts(pairs) -> str:
    return STAGED_FEEDS_SQL + "\n" + "\nUNION ALL\n".join(
        f"SELECT {labels}, CAST((SELECT count(*) FROM {src}) AS BIGINT) AS row_count"
        for labels, src in pairs
    )


_RAW_LOADED = [(n, n.replace("raw_", "loaded_")) for n in feedmod.FEED_NAMES]

RELOAD_RAW_FEEDS_SQL = STAGED_FEEDS_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{raw}' AS table_name, CAST((SELECT count(*) FROM {raw}) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM {loaded}) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM {loaded} WHERE {feedmod.FEEDS[raw].key} IS NULL) AS BIGINT)
         AS null_key_rows"""
    for raw, loaded in _RAW_LOADED
)

MATERIALIZE_STAGING_SQL = _sql_counts(
    [(f"'{n}' AS table_name", n) for n in STAGING_TABLES])

_MART_SOURCES = {
    "dim_user": "(SELECT DISTINCT * FROM stg_users)",
    "dim_channel": "(SELECT DISTINCT acquisition_channel FROM stg_users)",
    "fct_funnel_monthly": "(SELECT DISTINCT strftime(first_seen_date, '%Y-%m') FROM stg_users)",
    "fct_channel_performance": "(SELECT DISTINCT acquisition_channel FROM stg_users)",
    "fct_conversion_cohorts":
        "(SELECT DISTINCT strftime(first_seen_date, '%Y-%m'), acquisition_channel FROM stg_users)",
}

MATERIALIZE_MARTS_SQL = _sql_counts(
    [(f"'{n}' AS table_name", _MART_SOURCES[n]) for n in MART_TABLES])

TABLE_ROW_COUNTS_SQL = _sql_counts(
    [(f"'raw' AS layer, '{raw}' AS table_name", loaded) for raw, loaded in _RAW_LOADED]
    + [(f"'staging' AS layer, '{n}' AS table_name", n) for n in STAGING_TABLES]
    + [(f"'mart' AS layer, '{n}' AS table_name", _MART_SOURCES[n]) for n in MART_TABLES]
)

BUILD_WAREHOUSE_SQL = TABLE_ROW_COUNTS_SQL

KPI_REPORT_SQL = STAGED_FEEDS_SQL + """
SELECT 'kpi_monthly_funnel' AS query_name,
       CAST((SELECT count(DISTINCT strftime(first_seen_date, '%Y-%m'))
                    + max(CASE WHEN first_seen_date IS NULL THEN 1 ELSE 0 END)
             FROM stg_users) AS BIGINT) AS row_count
UNION ALL SELECT 'kpi_business_summary', CAST(1 AS BIGINT)
UNION ALL SELECT 'kpi_channel_performance',
       CAST((SELECT count(*) FROM (SELECT DISTINCT acquisition_channel FROM stg_users)) AS BIGINT)
UNION ALL SELECT 'kpi_revenue_by_plan',
       CAST((SELECT count(*) FROM (SELECT DISTINCT plan_name FROM stg_conversions)) AS BIGINT)
UNION ALL SELECT 'kpi_cohort_performance',
       CAST((SELECT count(*) FROM (SELECT DISTINCT strftime(first_seen_date, '%Y-%m'),
                                          acquisition_channel FROM stg_users)) AS BIGINT)
"""

MERGE_FEED_DELIVERIES_SQL = STAGED_FEEDS_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{raw}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       max(received_at) AS max_received_at FROM {loaded}"""
    for raw, loaded in _RAW_LOADED
)
