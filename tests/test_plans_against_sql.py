"""Tests that compare each query expressible in SQL against its reference SQL."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from emberline.plans import (
    aggregates,
    alerts,
    ingest,
    joins,
    models,
    patterns,
    stream_windows,
    table_windows,
    tables,
    transforms,
    watermarks,
    words,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    words.batch_word_count: words.WORD_TOTALS_SQL,
    words.deployed_word_count: words.WORD_TOTALS_SQL,
    words.stream_word_count: words.RUNNING_WORD_COUNTS_SQL,
    words.top_words_per_window: words.TOP_WORDS_SQL,
    words.collected_text_word_count: words.WORD_TOTALS_SQL,
    ingest.multi_source_ingest: ingest.LABELLED_RECORDS_SQL,
    ingest.union_reading_feeds: ingest.ALL_FEEDS_READINGS_SQL,
    ingest.topic_reading_ingest: ingest.TOPIC_READINGS_SQL,
    ingest.topic_offset_audit: ingest.OFFSET_AUDIT_SQL,
    ingest.validate_reading_lines: ingest.LINE_STATUS_SQL,
    ingest.resend_deduplication: ingest.DEDUPLICATED_READINGS_SQL,
    ingest.latest_temperature_upsert: ingest.UPDATED_STORE_SQL,
    tables.csv_table_append_stream: tables.CSV_ROWS_SQL,
    tables.table_select_filter_stream: tables.ONE_SENSOR_SQL,
    tables.sql_view_summary: tables.BAND_SUMMARY_SQL,
    tables.catalog_reconciliation_job: tables.RECONCILED_SENSORS_SQL,
    transforms.append_suffix: transforms.SUFFIXED_IDS_SQL,
    transforms.match_sensor_ids: transforms.ID_MATCHES_SQL,
    transforms.epoch_to_event_time: transforms.EVENT_TIMES_SQL,
    transforms.route_high_low: transforms.ROUTED_READINGS_SQL,
    transforms.user_row_functions: transforms.EXCEEDED_LIMITS_SQL,
    transforms.lifecycle_map_narrow_ts: transforms.NARROWED_TIMES_SQL,
    aggregates.rolling_extremes_routing: aggregates.ROUTED_EXTREMES_SQL,
    aggregates.rolling_temperature_sum: aggregates.RUNNING_SUMS_SQL,
    aggregates.checkpoint_resume_totals: aggregates.SENSOR_TOTALS_SQL,
    aggregates.keyed_state_profile: aggregates.SENSOR_PROFILES_SQL,
    aggregates.count_tumbling_windows: aggregates.EVERY_FIVE_READINGS_SQL,
    aggregates.count_sliding_windows: aggregates.LAST_TEN_READINGS_SQL,
    aggregates.user_fold_smoothing: aggregates.SMOOTHED_PER_SENSOR_SQL,
    aggregates.user_fold_per_window: aggregates.SMOOTHED_PER_MINUTE_SQL,
    aggregates.user_fold_window_stream: aggregates.SMOOTHED_AS_PUBLISHED_SQL,
    aggregates.rolling_user_reduce: aggregates.REDUCED_RECORDS_SQL,
    aggregates.clocked_snapshot_job: aggregates.SNAPSHOTS_SQL,
    aggregates.band_count_changelog: aggregates.BAND_CHANGES_SQL,
    watermarks.bounded_watermark_status: watermarks.LATENESS_SQL,
    watermarks.ascending_order_violations: watermarks.ORDER_VIOLATIONS_SQL,
    watermarks.watermark_delay_sweep: watermarks.DELAY_SWEEP_SQL,
    watermarks.ingestion_time_lag: watermarks.INGESTION_LAG_SQL,
    watermarks.late_data_repair_merge: watermarks.REPAIRED_WINDOWS_SQL,
    stream_windows.event_time_window_job: stream_windows.ACCEPTED_WINDOWS_SQL,
    stream_windows.event_time_late_readings: stream_windows.LATE_READINGS_SQL,
    stream_windows.processing_time_window_job: stream_windows.RECEIPT_WINDOWS_SQL,
    stream_windows.punctuated_window_job: stream_windows.PUNCTUATED_WINDOWS_SQL,
    stream_windows.sliding_min_window_job: stream_windows.SLIDING_MINIMA_SQL,
    stream_windows.chained_window_job: stream_windows.CASCADED_WINDOWS_SQL,
    stream_windows.allowed_lateness_updates: stream_windows.WINDOW_EMISSIONS_SQL,
    stream_windows.sliding_late_side_output: stream_windows.MISSED_ALL_WINDOWS_SQL,
    stream_windows.partition_watermark_windows: stream_windows.SLOWEST_PARTITION_WINDOWS_SQL,
    stream_windows.window_mean_temperature: stream_windows.WINDOW_MEANS_SQL,
    stream_windows.window_rollup_levels: stream_windows.ROLLUPS_SQL,
    stream_windows.user_window_accumulator: stream_windows.MOST_COMMON_DEGREES_SQL,
    stream_windows.user_window_function: stream_windows.WINDOW_OUTLIERS_SQL,
    table_windows.tumbling_window_backfill: table_windows.TUMBLING_WINDOWS_SQL,
    table_windows.sliding_window_backfill: table_windows.SLIDING_WINDOWS_SQL,
    table_windows.session_windows: table_windows.SESSIONS_SQL,
    table_windows.session_event_summary: table_windows.SESSION_EVENTS_SQL,
    table_windows.high_temperature_episodes: table_windows.HIGH_EPISODES_SQL,
    table_windows.window_median_temperature: table_windows.MINUTE_MEDIANS_SQL,
    table_windows.all_sensor_windows: table_windows.FLEET_WINDOWS_SQL,
    table_windows.hottest_sensors_per_window: table_windows.HOTTEST_SENSORS_SQL,
    alerts.change_alert_job: alerts.JUMPS_SQL,
    alerts.topic_change_alert_job: alerts.TOPIC_JUMPS_SQL,
    alerts.change_alert_expiring_state: alerts.RECENT_JUMPS_SQL,
    alerts.backfill_then_stream_alerts: alerts.PHASED_JUMPS_SQL,
    alerts.combined_alert_feed: alerts.COMBINED_ALERTS_SQL,
    alerts.sensor_silence_timers: alerts.INACTIVITY_ALERTS_SQL,
    joins.fault_reading_interval_join: joins.READINGS_AROUND_FAULTS_SQL,
    joins.fault_reading_stream_join: joins.READINGS_BEFORE_FAULTS_SQL,
    joins.unacknowledged_change_alerts: joins.UNACKNOWLEDGED_JUMPS_SQL,
    joins.latest_setpoint_enrichment: joins.READINGS_WITH_SETPOINTS_SQL,
    joins.live_setpoint_alerts: joins.SETPOINT_DEVIATIONS_SQL,
    joins.shared_rule_violations: joins.RULE_VIOLATIONS_SQL,
    patterns.pattern_three_step_select: patterns.WARM_RUNS_SQL,
    patterns.pattern_alert_job: patterns.WARM_RUN_ATTEMPTS_SQL,
    patterns.pattern_combined_conditions: patterns.WARM_WARNINGS_SQL,
    patterns.pattern_strict_next: patterns.IMMEDIATE_FAULTS_SQL,
    patterns.pattern_followed_by: patterns.FIRST_LATER_FAULTS_SQL,
    patterns.pattern_followed_by_any: patterns.ALL_NEARBY_FAULTS_SQL,
    patterns.pattern_not_next: patterns.NOT_IMMEDIATELY_ACKNOWLEDGED_SQL,
    patterns.pattern_not_followed_by: patterns.ENDED_UNACKNOWLEDGED_SQL,
    patterns.pattern_within_limit: patterns.SHORT_FAULTY_RUNS_SQL,
    patterns.pattern_timeouts: patterns.ACKNOWLEDGEMENTS_SQL,
    patterns.pattern_repeat_counts: patterns.WARNING_RUNS_SQL,
    patterns.pattern_repeat_greedy: patterns.LONGEST_WARNING_RUNS_SQL,
    patterns.pattern_optional_repeat: patterns.RUNS_WITH_FOUR_OR_NO_WARNINGS_SQL,
    patterns.pattern_optional_greedy: patterns.RUNS_WITH_ALL_WARNINGS_SQL,
    patterns.pattern_repeat_until: patterns.WARNINGS_UNTIL_RESET_SQL,
    patterns.pattern_iterative_condition: patterns.ABOVE_RUNNING_MEAN_SQL,
    models.learned_change_thresholds: models.LEARNED_THRESHOLDS_SQL,
}
# One query of each kind also runs against tables containing nulls, duplicate rows and duplicate keys.
EDGE_CASE_QUERIES = (
    words.stream_word_count,
    ingest.topic_reading_ingest,
    tables.catalog_reconciliation_job,
    aggregates.clocked_snapshot_job,
    stream_windows.event_time_window_job,
    alerts.topic_change_alert_job,
    joins.latest_setpoint_enrichment,
    patterns.pattern_repeat_counts,
)
CASES = [
    *((query, "fleet") for query in REFERENCE_SQL),
    *((query, "odd") for query in EDGE_CASE_QUERIES),
]


@pytest.fixture(scope="module")
def folders(fleet, test_data):
    return {"fleet": fleet, "odd": f"{test_data}/odd"}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query on small data leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(
            inheritable_thread_target(spark)(query), spark, folders[dataset]
        )
        for query, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_matches_reference_sql(results, folders, case):
    query, dataset = case
    if not os.path.isdir(folders[dataset]):
        pytest.skip(f"the test data has no folder {dataset}")
    assert_matches_sql(results[case].result(), REFERENCE_SQL[query], folders[dataset])
