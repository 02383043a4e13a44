"""Named queries over a folder of delivered feeds.

Each function takes ``(spark, source_dir)``: ``source_dir`` holds the five
feeds (``raw_users.parquet`` ...). Feeds are loaded under the load rule, then
staged, aggregated and reported exactly as the stored warehouse would be, and
the result is returned as a lazy DataFrame. Jobs that must store tables
(reload, build, exports) write to the warehouse for that source, see
:mod:`funnelry.plans.jobs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelry.operators import (
    acquisition,
    active_users,
    attribution,
    cohorts,
    automation,
    conversion,
    events,
    experiments,
    forecasts,
    history,
    identities,
    kpis,
    propensity,
    purchases,
    quality,
    refunds,
    restatements,
    segments,
    spend_response,
    staging,
)
from funnelry.plans import incremental, jobs
from funnelry.plans.layers import STAGING_TABLES, Layers
from funnelry.session import materialize, use_utc
from funnelry.sources import feeds
from funnelry.sources.warehouse import REPORT, Warehouse, WarehouseConflict


def _layers(spark: SparkSession, source_dir: str, shared=()) -> Layers:
    """Layers over the feeds; feeds in ``shared`` are checkpointed (read in several branches)."""
    return Layers.from_feeds(spark, source_dir, shared)


def _shared_segment(spark: SparkSession, source_dir: str):
    """The default segment, checkpointed once for reports built from several summaries."""
    return materialize(segments.segment_filter(_layers(spark, source_dir).user_funnel_base))


# -- staging ----------------------------------------------------------------
def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).stg_users


def stg_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).stg_sessions


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).stg_events


def stg_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).stg_signups


def stg_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).stg_conversions


# -- marts --------------------------------------------------------------------
def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).dim_user


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).dim_channel


def user_conversion_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).rollup


def fct_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).fct_funnel_monthly


def fct_channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).fct_channel_performance


def fct_conversion_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).fct_conversion_cohorts


# -- KPIs -------------------------------------------------------------------------
def kpi_monthly_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_monthly_funnel(_layers(spark, source_dir).fct_funnel_monthly)


def kpi_business_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return kpis.kpi_business_summary(lay.dim_user, lay.rollup)


def kpi_channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_channel_performance(_layers(spark, source_dir).fct_channel_performance)


def kpi_revenue_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_revenue_by_plan(_layers(spark, source_dir).stg_conversions)


def kpi_cohort_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_cohort_performance(_layers(spark, source_dir).fct_conversion_cohorts)


# -- segments (default selection: every user) -----------------------------------
def user_funnel_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return _layers(spark, source_dir).user_funnel_base


def segment_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_options(user_funnel_base(spark, source_dir))


# ``selection`` is what segments.segment_filter takes: channels, countries, devices,
# month_from, month_to.
def segment_filter(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.segment_filter(user_funnel_base(spark, source_dir), **selection)


def segment_comparison(
    spark: SparkSession, source_dir: str, a: dict | None = None, b: dict | None = None
) -> DataFrame:
    """Headline figures of two selections side by side; by default mobile against desktop."""
    base = _shared_segment(spark, source_dir)
    a, b = a or {"devices": ["mobile"]}, b or {"devices": ["desktop"]}
    return segments.segment_comparison(
        segments.segment_filter(base, **a), segments.segment_filter(base, **b)
    )


def segment_monthly_funnel(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.segment_monthly_funnel(segment_filter(spark, source_dir, **selection))


def segment_channel_summary(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.segment_channel_summary(segment_filter(spark, source_dir, **selection))


def segment_country_summary(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.segment_country_summary(segment_filter(spark, source_dir, **selection))


def segment_plan_summary(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.segment_plan_summary(segment_filter(spark, source_dir, **selection))


def segment_headline_kpis(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.segment_headline_kpis(segment_filter(spark, source_dir, **selection))


def device_funnel_summary(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.device_funnel_summary(segment_filter(spark, source_dir, **selection))


def channel_conversion_lift(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.channel_conversion_lift(segment_filter(spark, source_dir, **selection))


def largest_dropoff(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.largest_dropoff(segment_headline_kpis(spark, source_dir, **selection))


def top_channel(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.top_channel(segment_channel_summary(spark, source_dir, **selection))


def best_cohort_month(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.best_cohort_month(segment_monthly_funnel(spark, source_dir, **selection))


def top_plan(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.top_plan(segment_plan_summary(spark, source_dir, **selection))


def best_country(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return segments.best_country(segment_country_summary(spark, source_dir, **selection))


def segment_user_detail(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    """Write the extract of a selection as a folder of files and return its rows."""
    wh = _warehouse(spark, source_dir)
    jobs.write_user_detail(segment_filter(spark, source_dir, **selection), wh)
    return wh.read(REPORT, "extract/segment_user_detail").orderBy("cohort_month", "user_id")


#: Selections that the saved-segments report refreshes unless others are given.
SAVED_SEGMENTS = {
    "all": {},
    "paid_2025": {"channels": ["Paid Search", "Paid Social"], "month_from": "2025-01", "month_to": "2025-12"},
    "uk_mobile": {"countries": ["UK"], "devices": ["mobile"]},
    "none": {"channels": []},
}


# -- events and sessions ------------------------------------------------------
def _delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_feed(spark, source_dir, name)


def dedupe_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.dedupe_events(_delivered(spark, source_dir, "raw_events"))


def sessionize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.sessionize_events(_layers(spark, source_dir).stg_events)


def session_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return events.session_activity_summary(lay.stg_sessions, lay.stg_events)


def landing_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return events.landing_page_performance(lay.stg_sessions, lay.stg_events, lay.stg_users)


def traffic_source_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.traffic_source_monthly(_layers(spark, source_dir).stg_sessions)


def event_sequence_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.event_sequence_funnel(_layers(spark, source_dir).stg_events)


def top_session_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.top_session_paths(_layers(spark, source_dir).stg_events)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.daily_active_users(_layers(spark, source_dir).stg_events)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.approx_daily_active_users(_layers(spark, source_dir).stg_events)


def event_name_daily_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.event_name_daily_pivot(_layers(spark, source_dir).stg_events)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.late_arrival_report(_delivered(spark, source_dir, "raw_events"))


# -- purchases -----------------------------------------------------------------
def repeat_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.repeat_purchase_summary(_layers(spark, source_dir).rollup)


def plan_switch_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.plan_switch_transitions(_layers(spark, source_dir).stg_conversions)


def monthly_revenue_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.monthly_revenue_by_plan(_layers(spark, source_dir).stg_conversions)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir, shared=("raw_users", "raw_signups", "raw_conversions"))
    return purchases.revenue_reconciliation([
        ("stg_conversions", lay.stg_conversions, "revenue"),
        ("kpi_revenue_by_plan", kpis.kpi_revenue_by_plan(lay.stg_conversions), "total_revenue"),
        ("fct_funnel_monthly", lay.fct_funnel_monthly, "total_revenue"),
        ("fct_channel_performance", lay.fct_channel_performance, "total_revenue"),
        ("fct_conversion_cohorts", lay.fct_conversion_cohorts, "total_revenue"),
        ("segment_headline_kpis",
         segments.segment_headline_kpis(segments.segment_filter(lay.user_funnel_base)),
         "total_revenue"),
    ])


def monthly_revenue_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.monthly_revenue_movement(_layers(spark, source_dir).stg_conversions)


# -- acquisition cost and experiments -------------------------------------------------
def _spend(spark: SparkSession, source_dir: str) -> DataFrame:
    delivered = _delivered(spark, source_dir, feeds.SPEND.name)
    return staging.stg_channel_spend(feeds.load_latest(delivered, feeds.SPEND))


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return acquisition.campaign_performance(lay.stg_sessions, lay.stg_users, lay.rollup, _spend(spark, source_dir))


def channel_acquisition_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir, shared=("raw_users", "raw_conversions"))
    return acquisition.channel_acquisition_payback(
        lay.stg_users, lay.stg_conversions, lay.fct_conversion_cohorts, _spend(spark, source_dir)
    )


def experiment_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read out a test whose arms were dealt by the last digit of the user id."""
    return experiments.experiment_readout(
        user_funnel_base(spark, source_dir), experiments.arm_by_last_digit(F.col("user_id"))
    )


def experiment_revenue_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per user of a test whose arms were dealt by the last digit of the user id."""
    return experiments.experiment_revenue_readout(
        user_funnel_base(spark, source_dir), experiments.arm_by_last_digit(F.col("user_id"))
    )


def channel_spend_response(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_response.channel_spend_response(_layers(spark, source_dir).stg_users, _spend(spark, source_dir))


# -- cohorts, timing and monitoring ------------------------------------------------
def conversion_window_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return cohorts.conversion_window_funnel(lay.stg_users, lay.stg_conversions)


def channel_cohort_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return cohorts.channel_cohort_ltv(lay.stg_users, lay.stg_conversions)


def activation_time_to_value(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return cohorts.activation_time_to_value(lay.stg_signups, lay.stg_users)


def stage_lag_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir, shared=("raw_conversions",))
    return cohorts.stage_lag_by_channel(lay.user_funnel_base, lay.stg_conversions)


def retention_after_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return cohorts.retention_after_conversion(lay.stg_conversions, lay.stg_sessions)


def cohort_activity_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return cohorts.cohort_activity_retention(lay.stg_users, lay.stg_sessions)


def signup_attempt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.signup_attempt_summary(_layers(spark, source_dir).stg_signups)


def daily_signup_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.daily_signup_anomalies(_layers(spark, source_dir).stg_signups)


def funnel_cube_channel_country_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.funnel_cube_channel_country_device(user_funnel_base(spark, source_dir))


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.approx_session_duration_quantiles(_layers(spark, source_dir).stg_sessions)


# -- data quality ------------------------------------------------------------------
def _delivered_all(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return feeds.read_feeds(spark, source_dir)


def _staged_all(lay: Layers) -> dict[str, DataFrame]:
    return {n: lay.staged(n) for n in STAGING_TABLES}


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return quality.check_primary_keys(_delivered_all(spark, source_dir), _staged_all(lay))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir, shared=("raw_users", "raw_sessions"))
    return quality.check_foreign_keys(_staged_all(lay))


def stage_source_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return quality.stage_source_agreement(lay.stg_users, lay.stg_signups, lay.stg_conversions, lay.stg_events)


def stitch_user_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return identities.stitch_user_identities(lay.stg_users, lay.stg_sessions, lay.stg_events)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_null_profile(_delivered_all(spark, source_dir))


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.feed_freshness(_delivered_all(spark, source_dir))


# -- user record history -------------------------------------------------------------
def latest_user_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.latest_user_records(_delivered(spark, source_dir, "raw_users"))


def user_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.user_record_history(_delivered(spark, source_dir, "raw_users"))


# -- conversion over time -------------------------------------------------------------
def conversion_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    last = _delivered(spark, source_dir, "raw_conversions").select(F.max("received_at").cast("date"))
    return conversion.conversion_curves(latest_user_records(spark, source_dir), _layers(spark, source_dir).stg_conversions, last)


def conversion_rate_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.conversion_rate_drivers(latest_user_records(spark, source_dir), _layers(spark, source_dir).rollup)


def match_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return refunds.match_refunds(_layers(spark, source_dir).stg_conversions)


def repeat_purchase_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    last = _delivered(spark, source_dir, "raw_conversions").select(F.max("received_at").cast("date"))
    return forecasts.repeat_purchase_forecast(_layers(spark, source_dir).stg_conversions, last)


def funnel_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return restatements.funnel_restatements(feeds.read_feeds(spark, source_dir, incremental.FUNNEL_FEEDS))


# -- attribution -----------------------------------------------------------------------
def attribution_first_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return attribution.attribution_first_touch(lay.stg_conversions, lay.stg_sessions)


def attribution_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return attribution.attribution_last_touch(lay.stg_conversions, lay.stg_sessions)


def attribution_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return attribution.attribution_linear(lay.stg_conversions, lay.stg_sessions)


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    lay = _layers(spark, source_dir)
    return attribution.markov_channel_attribution(lay.stg_conversions, lay.stg_sessions)


# -- propensity -------------------------------------------------------------------------
def conversion_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return propensity.conversion_propensity_model(user_funnel_base(spark, source_dir))


def lead_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    base = user_funnel_base(spark, source_dir)
    return propensity.lead_scoring(base, propensity.conversion_propensity_model(base))


# -- stored warehouse jobs ------------------------------------------------------------
# These write to the warehouse of the source folder (see funnelry.sources.warehouse)
# and return the job's report.
def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    use_utc(spark)
    return Warehouse.for_source(spark, source_dir)


#: How often a job is run when other jobs keep replacing the tables that it reads.
ATTEMPTS = 10


def _run(spark: SparkSession, source_dir: str, job: Callable[[Warehouse], DataFrame]) -> DataFrame:
    """Run a job on the source's warehouse; again on its new tables if another job replaced what it read."""
    for left in reversed(range(ATTEMPTS)):
        wh = _warehouse(spark, source_dir)
        try:
            return job(wh)
        except WarehouseConflict:
            wh.close()
            if not left:
                raise


def _run_built(spark: SparkSession, source_dir: str, job: Callable[[Warehouse], DataFrame]) -> DataFrame:
    """Like :func:`_run`, with a warehouse that is built anew if its feeds have changed since the last build."""

    def build_first(wh: Warehouse) -> DataFrame:
        inputs = feeds.delivered_files(spark, source_dir)
        if not jobs.is_built(wh) or wh.inputs != inputs:
            jobs.build_warehouse(spark, _delivered_all(spark, source_dir), wh, inputs)
        return job(wh)

    return _run(spark, source_dir, build_first)


def reload_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir, lambda wh: jobs.reload_raw_feeds(spark, _delivered_all(spark, source_dir), wh))


def materialize_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    def job(wh: Warehouse) -> DataFrame:
        jobs.reload_raw_feeds(spark, _delivered_all(spark, source_dir), wh)
        return jobs.materialize_staging(wh)

    return _run(spark, source_dir, job)


def materialize_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    def job(wh: Warehouse) -> DataFrame:
        jobs.reload_raw_feeds(spark, _delivered_all(spark, source_dir), wh)
        jobs.materialize_staging(wh)
        return jobs.materialize_marts(wh)

    return _run(spark, source_dir, job)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = feeds.delivered_files(spark, source_dir)
    return _run(spark, source_dir, lambda wh: jobs.build_warehouse(spark, _delivered_all(spark, source_dir), wh, inputs))


def separate_automated_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_built(spark, source_dir, jobs.separate_automated_traffic)


def clean_up_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse twice and free what the first build left behind."""
    for _ in range(2):
        wh = _warehouse(spark, source_dir)
        jobs.build_warehouse(spark, _delivered_all(spark, source_dir), wh, feeds.delivered_files(spark, source_dir))
        wh.close()
    return jobs.clean_up_warehouse(wh)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_built(spark, source_dir, jobs.table_row_counts)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_built(spark, source_dir, jobs.kpi_report)


def validate_and_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_built(spark, source_dir, jobs.validate_and_quarantine)


def segment_dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_built(spark, source_dir, jobs.segment_dashboard_refresh)


def merge_feed_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return incremental.merge_feed_deliveries(spark, _delivered_all(spark, source_dir), wh)


def incremental_funnel_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return incremental.incremental_funnel_refresh(spark, _delivered_all(spark, source_dir), wh)


def active_users_from_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored rollup of active users up to date and answer from it."""
    wh = _warehouse(spark, source_dir)
    delivered = feeds.read_feeds(spark, source_dir, ("raw_events", "raw_users"))
    return active_users.active_users(incremental.refresh_active_users(delivered, wh))
