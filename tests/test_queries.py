"""Compare named queries with their reference SQL, where one exists, on the sample data."""

import json

import pytest

from linepulse.plans import (
    edge,
    edge_sql,
    kpis,
    kpis_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    parser,
    parser_sql,
    process,
    process_sql,
)
from tests.comparison import assert_matches_sql, to_sorted_tuples, run_sql

SQL_BY_QUERY = {
    edge.edge_backfill_job: edge_sql.BACKFILLED_ENVELOPES,
    edge.edge_realtime_job: edge_sql.LIVE_ENVELOPES,
    edge.end_to_end_backfill_job: edge_sql.KPIS_FROM_LOGS,
    edge.page_edge_logs: edge_sql.FIRST_PAGES,
    edge.replay_progress: edge_sql.PROGRESS_PER_FILE,
    edge.cursor_skip_audit: edge_sql.ROWS_BEHIND_CURSOR,
    edge.parse_uplinks: edge_sql.UPLINK_FIELDS,
    edge.decode_sensor_frames: edge_sql.FRAME_READINGS,
    edge.extract_metric_values: edge_sql.METRIC_VALUES,
    edge.payload_schema_profile: edge_sql.PAYLOAD_PATHS,
    edge.gateway_link_quality: edge_sql.LINK_QUALITY,
    parser.normalize_backfill_job: parser_sql.PUBLISHED_EVENTS,
    parser.normalize_stream_job: parser_sql.PUBLISHED_EVENTS,
    parser.end_to_end_stream_job: parser_sql.LIVE_KPIS_FROM_MESSAGES,
    parser.dedup_retransmissions: parser_sql.RETRANSMISSION_DECISIONS,
    parser.dedup_lost_readings: parser_sql.LOST_READINGS,
    parser.stuck_counter_audit: parser_sql.STUCK_COUNTERS,
    parser.message_accounting: parser_sql.OUTCOMES_PER_SENDER,
    parser.delivery_latency: parser_sql.DELIVERY_DELAYS,
    parser.route_dead_letters: parser_sql.DEAD_LETTERS,
    parser.dead_letter_redrive: parser_sql.RECOVERED_EVENTS,
    parser.dead_letter_triage: parser_sql.DEAD_LETTER_CAUSES,
    loading.ingest_stream_job: loading_sql.LOADED_ROWS,
    loading.decode_canonical_messages: loading_sql.DECODED_EVENTS,
    loading.rebuild_raw_tables: loading_sql.TABLE_CONTENTS,
    loading.merge_events_into_archive: loading_sql.MERGED_ARCHIVE,
    kpis.kpi_backfill_job: kpis_sql.DAILY_KPIS,
    kpis.kpi_stream_job: kpis_sql.LIVE_KPIS,
    kpis.stream_current_kpis: kpis_sql.CURRENT_KPIS,
    kpis.incremental_kpi_refresh: kpis_sql.REFRESHED_KPIS,
    kpis.kpi_history_compaction: kpis_sql.CLOSING_VALUES,
    kpis.kpi_restatement: kpis_sql.RESTATED_KPIS,
    kpis.running_kpis: kpis_sql.RUNNING_KPIS,
    kpis.late_weighings: kpis_sql.LATE_WEIGHINGS,
    kpis.late_data_kpi_impact: kpis_sql.GRACE_PERIOD_IMPACT,
    kpis.kpi_rollup: kpis_sql.OUTPUT_ROLLUP,
    kpis.kpi_by_local_shift: kpis_sql.OUTPUT_BY_SHIFT,
    kpis.worst_lines_by_yield: kpis_sql.WORST_LINES,
    kpis.kpi_trailing_week: kpis_sql.TRAILING_WEEK,
    process.weight_capability: process_sql.PROCESS_CAPABILITY,
    process.weight_smoothing_chart: process_sql.SMOOTHED_WEIGHTS,
    process.weight_change_points: process_sql.WEIGHT_SEGMENTS,
    process.machine_state_intervals: process_sql.STATE_INTERVALS,
    process.machine_reliability: process_sql.RELIABILITY,
    process.output_per_machine_run: process_sql.OUTPUT_PER_INTERVAL,
    process.weighings_with_conditions: process_sql.TRACED_CONDITIONS,
    process.line_daily_scorecard: process_sql.DAILY_SCORECARD,
    process.shift_effectiveness_job: process_sql.SHIFT_EFFECTIVENESS,
    monitoring.stream_daily_close: monitoring_sql.CLOSED_DAYS,
    monitoring.stream_sliding_yield: monitoring_sql.SLIDING_YIELD,
    monitoring.stream_production_runs: monitoring_sql.PRODUCTION_RUNS,
    monitoring.stream_rejects_with_oil: monitoring_sql.REJECTS_WITH_OIL,
    monitoring.stream_device_state: monitoring_sql.DEVICE_STATES,
    monitoring.stream_silence_alerts: monitoring_sql.SILENCES,
    monitoring.stream_battery_alerts: monitoring_sql.BATTERY_ALERTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_envelopes_match_sql_ignoring_inline_payload_formatting(spark, data_dir):
    actual = to_sorted_tuples(parser.parse_envelopes(spark, data_dir).toArrow())
    expected = to_sorted_tuples(run_sql(parser_sql.ENVELOPE_FIELDS, data_dir))
    for (*fields, payload), (*expected_fields, expected_payload) in zip(
        actual, expected, strict=True
    ):
        assert fields == expected_fields
        assert payload == expected_payload or json.loads(payload) == json.loads(
            expected_payload
        )


def test_quarantined_records_match_sql_and_have_a_reason(spark, data_dir):
    quarantined_df = loading.quarantine_failed_records(spark, data_dir)
    assert quarantined_df.where("coalesce(reason, '') = ''").isEmpty()
    assert_matches_sql(
        quarantined_df.drop("reason"), loading_sql.UNDECODABLE_MESSAGES, data_dir
    )
