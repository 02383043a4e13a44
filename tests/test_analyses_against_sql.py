"""Purchase, cohort, quality, history and attribution queries against DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from funnelry import queries
from funnelry.operators import attribution, cohorts, history, purchases, quality

CASES = [
    (queries.repeat_purchase_summary, purchases.REPEAT_PURCHASE_SUMMARY_SQL),
    (queries.plan_switch_transitions, purchases.PLAN_SWITCH_TRANSITIONS_SQL),
    (queries.monthly_revenue_by_plan, purchases.MONTHLY_REVENUE_BY_PLAN_SQL),
    (queries.conversion_window_funnel, cohorts.CONVERSION_WINDOW_FUNNEL_SQL),
    (queries.stage_lag_by_channel, cohorts.STAGE_LAG_BY_CHANNEL_SQL),
    (queries.channel_cohort_ltv, cohorts.CHANNEL_COHORT_LTV_SQL),
    (queries.activation_time_to_value, cohorts.ACTIVATION_TIME_TO_VALUE_SQL),
    (queries.retention_after_conversion, cohorts.RETENTION_AFTER_CONVERSION_SQL),
    (queries.cohort_activity_retention, cohorts.COHORT_ACTIVITY_RETENTION_SQL),
    (queries.signup_attempt_summary, cohorts.SIGNUP_ATTEMPT_SUMMARY_SQL),
    (queries.daily_signup_anomalies, cohorts.DAILY_SIGNUP_ANOMALIES_SQL),
    (queries.funnel_cube_channel_country_device, cohorts.FUNNEL_CUBE_CHANNEL_COUNTRY_DEVICE_SQL),
    (queries.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (queries.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (queries.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    (queries.feed_freshness, quality.FEED_FRESHNESS_SQL),
    (queries.latest_user_records, history.LATEST_USER_RECORDS_SQL),
    (queries.user_record_history, history.USER_RECORD_HISTORY_SQL),
    (queries.attribution_first_touch, attribution.ATTRIBUTION_FIRST_TOUCH_SQL),
    (queries.attribution_last_touch, attribution.ATTRIBUTION_LAST_TOUCH_SQL),
    (queries.attribution_linear, attribution.ATTRIBUTION_LINEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    src = data_dir(scale)
    con = duck_for(src)
    assert_same_rows(query(spark, src), con, sql)
