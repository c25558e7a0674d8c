"""Check every query that can be expressed in plain SQL against its DuckDB reference result."""

import pytest

from tests.support import assert_same_rows, run_sql
from vitalframe.alerts import duckdb_sql as alerts_sql
from vitalframe.alerts import queries as alerts
from vitalframe.analytics import duckdb_sql as analytics_sql
from vitalframe.analytics import queries as analytics
from vitalframe.ingest import duckdb_sql as ingest_sql
from vitalframe.ingest import queries as ingest
from vitalframe.plans import duckdb_sql as plans_sql
from vitalframe.plans import queries as plans
from vitalframe.quality import duckdb_sql as quality_sql
from vitalframe.quality import queries as quality
from vitalframe.serving import duckdb_sql as serving_sql
from vitalframe.serving import queries as serving
from vitalframe.streaming import duckdb_sql as streaming_sql
from vitalframe.streaming import queries as streaming
from vitalframe.tiers import duckdb_sql as tiers_sql
from vitalframe.tiers import queries as tiers

REFERENCE_SQL = {
    ingest.ingest_drifted_csv: ingest_sql.READINGS_BY_NAME,
    ingest.upload_validation_report: ingest_sql.FILE_REPORT,
    ingest.upload_quarantine: ingest_sql.QUARANTINE,
    ingest.keep_extra_upload_fields: ingest_sql.EXTRA_FIELDS,
    tiers.clean_readings: tiers_sql.MINUTE_TIER,
    tiers.hourly_features: tiers_sql.HOURLY_TIER,
    tiers.label_day_periods: tiers_sql.DAY_PERIODS,
    tiers.rolling_baselines: tiers_sql.ROLLING_BASELINES,
    tiers.calendar_baselines: tiers_sql.CALENDAR_BASELINES,
    tiers.daily_rollup: tiers_sql.DAILY_ROLLUP,
    tiers.daily_moving_averages: tiers_sql.MOVING_AVERAGES,
    tiers.unify_daily_sources: tiers_sql.UNIFIED_DAYS,
    alerts.alert_hr_spike: alerts_sql.HR_SPIKES,
    alerts.alert_low_spo2: alerts_sql.LOW_OXYGEN,
    alerts.alert_low_activity: alerts_sql.LOW_ACTIVITY,
    alerts.alert_sleep_reduction: alerts_sql.SHORT_SLEEP,
    alerts.alert_rising_resting_hr: alerts_sql.RISING_HR,
    alerts.alert_messages: alerts_sql.MESSAGES,
    alerts.alert_counts: alerts_sql.ALERT_COUNTS,
    alerts.alerts_page: alerts_sql.FIRST_PAGE,
    alerts.spike_episodes: alerts_sql.SPIKE_EPISODES,
    alerts.replay_trend_alerts: alerts_sql.REPLAYED_RISING_HR,
    alerts.threshold_backtest: alerts_sql.THRESHOLD_BACKTEST,
    serving.list_users: serving_sql.USERS,
    serving.user_summary: serving_sql.SUMMARIES,
    serving.readings_to_summaries: serving_sql.SUMMARIES_FROM_READINGS,
    serving.user_profiles: serving_sql.PROFILES,
    serving.recent_days: serving_sql.RECENT_DAYS,
    serving.metric_trends: serving_sql.TRENDS,
    serving.validate_requests: serving_sql.REQUEST_STATUSES,
    serving.answer_alert_requests: serving_sql.ALERT_RESPONSES,
    serving.answer_users_requests: serving_sql.USER_LIST_RESPONSES,
    serving.answer_summary_requests: serving_sql.SUMMARY_RESPONSES,
    serving.answer_daily_requests: serving_sql.DAILY_RESPONSES,
    serving.answer_profile_requests: serving_sql.PROFILE_RESPONSES,
    serving.answer_trend_requests: serving_sql.TREND_RESPONSES,
    serving.dashboard_kpis: serving_sql.CARDS,
    serving.dashboard_chart_series: serving_sql.CHART_SERIES,
    serving.dashboard_daily_log: serving_sql.DAILY_LOG,
    serving.dashboard_alert_list: serving_sql.ALERT_LISTS,
    serving.dashboard_trend_directions: serving_sql.TREND_DIRECTIONS,
    plans.process_readings: plans_sql.DAILY_TIER,
    plans.readings_to_alerts: plans_sql.ALERTS_FROM_READINGS,
    plans.generate_insights: plans_sql.PRIORITISED_ALERTS,
    plans.export_by_user: plans_sql.EXPORT_MANIFEST,
    plans.reload_exported_readings: plans_sql.RAW_SAMPLES,
    plans.incremental_tier_refresh: plans_sql.DAILY_TIER_WITH_LOADS,
    plans.upsert_daily_feed: plans_sql.MERGED_DAILY_REPORTS,
    plans.reconcile_alert_store: plans_sql.RECONCILED_ALERTS,
    plans.backfill_baselines: plans_sql.BACKFILLED_BASELINES,
    plans.run_control_totals: plans_sql.CONTROL_TOTALS,
    plans.serve_bucketed_tiers: serving_sql.OVERVIEWS,
    plans.erase_user_data: plans_sql.ERASURE_RECEIPT,
    quality.validate_readings: quality_sql.FAULTS_PER_USER,
    quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.sensor_dropouts: quality_sql.DROPOUTS,
    quality.dedupe_readings: quality_sql.LATEST_DELIVERIES,
    quality.resample_minute_grid: quality_sql.MINUTE_GRID,
    quality.cadence_adjusted_days: quality_sql.WEAR_PER_DAY,
    analytics.sleep_sessions: analytics_sql.SLEEP_SESSIONS,
    analytics.sleeping_resting_hr: analytics_sql.RESTING_HR,
    analytics.desaturation_episodes: analytics_sql.OXYGEN_DIPS,
    analytics.spike_activity_context: analytics_sql.SPIKES_IN_CONTEXT,
    analytics.multi_metric_deviations: analytics_sql.DEVIATING_HOURS,
    analytics.weekly_rhythm: analytics_sql.WEEKLY_RHYTHM,
    analytics.robust_baselines: analytics_sql.SIGMA_CLIPPED_BASELINES,
    analytics.cohort_weekly_report: analytics_sql.COHORT_WEEKS,
    analytics.personal_vs_population: analytics_sql.BASELINE_COMPARISON,
    analytics.evaluate_spike_alerts: analytics_sql.SPIKE_RULE_SCORES,
    analytics.approx_personal_ranges: analytics_sql.TYPICAL_HEART_RATES,
    analytics.approx_vital_percentiles: analytics_sql.NORMAL_RANGES,
    analytics.readings_with_known_report: analytics_sql.AS_OF_REPORTS,
    analytics.decayed_hr_baseline: analytics_sql.DECAYED_BASELINES,
    streaming.stream_spo2_escalations: alerts_sql.ESCALATIONS,
    streaming.stream_report_conflicts: quality_sql.REPORT_VERDICTS,
    streaming.stream_dedupe_readings: streaming_sql.DISTINCT_READINGS,
    streaming.stream_clean_readings: streaming_sql.CLEAN_READINGS,
    streaming.stream_hourly_rollup: streaming_sql.HOURLY_AGGREGATES,
    streaming.stream_low_spo2_alerts: streaming_sql.OXYGEN_ALERTS,
    streaming.stream_wear_sessions: streaming_sql.WEAR_SESSIONS,
    streaming.stream_daily_rollup: streaming_sql.DAILY_AGGREGATES,
    streaming.stream_hr_spike_alerts: streaming_sql.ACTIVE_SPIKE_ALERTS,
    streaming.stream_trend_alerts: streaming_sql.ACTIVE_TREND_ALERTS,
    streaming.stream_user_summary: streaming_sql.LATEST_SNAPSHOTS,
}
CORE_QUERIES = [
    plans.readings_to_alerts,
    plans.generate_insights,
    serving.user_profiles,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_matches_sql_on_edge_case_data(spark, odd_tables, query):
    expected = run_sql(odd_tables, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_tables), expected)


@pytest.mark.parametrize("query", CORE_QUERIES, ids=name_of)
def test_matches_sql_on_realistic_data(spark, small_tables, query):
    assert_same_rows(
        query(spark, small_tables), run_sql(small_tables, REFERENCE_SQL[query])
    )
