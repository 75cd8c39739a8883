"""Check that each built-in plan with a reference SQL query returns the same rows as DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from queue import SimpleQueue

import pytest

from logweir.plans import (
    health,
    learning,
    loading,
    maintenance,
    monitoring,
    payloads,
    security,
    segments,
    shipping,
    volume,
)
from tests.compare import assert_matches_sql, connect_duckdb

PARALLEL_RUNS = 4
RUNS = [
    (shipping.ship_logs, shipping.SHIPPED_MESSAGES_SQL),
    (shipping.merge_sources, shipping.MERGED_SOURCES_SQL),
    (shipping.parse_syslog, shipping.SYSLOG_FIELDS_SQL),
    (shipping.add_parsed_time, shipping.PARSED_TIMES_SQL),
    (shipping.add_zoned_time, shipping.ZONED_TIMES_SQL),
    (shipping.enrich, shipping.MACHINE_VALUES_SQL),
    (shipping.enrich_as_of, shipping.MACHINE_VALUES_AS_OF_SQL),
    (shipping.retag, shipping.TAG_PASSES_SQL),
    (shipping.route_by_tag, shipping.ROUTES_SQL),
    (shipping.stream_route_fanout, shipping.TEAM_ROUTES_SQL),
    (shipping.publish_topic, shipping.ALL_MESSAGES_SQL),
    (payloads.decode_json, payloads.PAYLOAD_STATUS_SQL),
    (payloads.project_log_row, payloads.PLAIN_ROWS_SQL),
    (payloads.escape_fields, payloads.ESCAPED_TEXTS_SQL),
    (payloads.coerce_timestamp, payloads.EVENT_TIMES_SQL),
    (payloads.parse_error_rows, payloads.PARSE_ERROR_ROWS_SQL),
    (payloads.type_error_rows, payloads.TYPE_ERROR_ROWS_SQL),
    (payloads.format_rows, payloads.LOG_ROWS_SQL),
    (payloads.assign_day_window, payloads.DAY_WINDOWS_SQL),
    (payloads.shard_name, payloads.SHARD_NAMES_SQL),
    (payloads.stamp_arrival, payloads.ARRIVALS_BY_TOPIC_CLOCK_SQL),
    (payloads.shard_status_counts, payloads.SHARD_STATUS_COUNTS_SQL),
    (payloads.bad_payloads_by_host, payloads.BAD_PAYLOADS_BY_HOST_SQL),
    (payloads.payload_key_profile, payloads.PAYLOAD_KEY_PROFILE_SQL),
    (loading.load_sharded, loading.SHARDED_ROWS_SQL),
    (loading.load_hourly_shards, loading.HOURLY_SHARDS_SQL),
    (loading.flush_every, loading.DAILY_SHARD_SIZES_SQL),
    (loading.load_static, loading.EXTENDED_HISTORY_SQL),
    (loading.observe_errors, loading.STATUS_TOTALS_SQL),
    (loading.load_with_quarantine, loading.TABLE_AND_QUARANTINE_SQL),
    (loading.stream_dedupe_deliveries, loading.DISTINCT_MESSAGES_SQL),
    (loading.archive_logs, loading.ARCHIVED_LINES_SQL),
    (loading.load_and_archive, loading.DAILY_RECONCILIATION_SQL),
    (loading.read_topic, loading.RECORDED_DELIVERIES_SQL),
    (loading.ensure_table, loading.HISTORY_SHARD_SIZES_SQL),
    (loading.write_table, loading.LOADED_ROWS_SQL),
    (loading.write_sharded, loading.SHARDED_ROWS_SQL),
    (loading.write_archive, loading.ARCHIVED_LINES_BY_DAY_SQL),
    (maintenance.upsert_machines, maintenance.CURRENT_MACHINES_SQL),
    (maintenance.machine_history, maintenance.MACHINE_PERIODS_SQL),
    (maintenance.replay_archive, maintenance.REPLAYED_ROWS_SQL),
    (maintenance.republish_log_rows, maintenance.REPUBLISHED_MESSAGES_SQL),
    (maintenance.repair_error_rows, maintenance.REPAIRED_HISTORY_SQL),
    (maintenance.backfill_enrichment, maintenance.ENRICHED_HISTORY_SQL),
    (maintenance.reshard_by_event_day, maintenance.RESHARDED_HISTORY_SQL),
    (maintenance.expire_shards, maintenance.RETAINED_SHARDS_SQL),
    (segments.resume_from_positions, segments.UNREAD_LINES_SQL),
    (segments.recover_dated_lines, segments.DATED_LINES_SQL),
    (segments.join_continuation_lines, segments.JOINED_RECORDS_SQL),
    (segments.resolve_repeat_notices, segments.OCCURRENCES_SQL),
    (segments.drop_mirrored_kernel_lines, segments.UNMIRRORED_LINES_SQL),
    (segments.lines_around_match, segments.MATCH_CONTEXT_SQL),
    (segments.source_parse_report, segments.SOURCE_PARSE_REPORT_SQL),
    (segments.unmatched_line_reasons, segments.UNMATCHED_REASONS_SQL),
    (segments.segment_gaps, segments.SEGMENT_GAPS_SQL),
    (segments.reader_backlog, segments.READER_BACKLOG_SQL),
    (segments.route_rule_usage, segments.RULE_USAGE_SQL),
    (segments.fleet_coverage, segments.FLEET_COVERAGE_SQL),
    (segments.clock_offsets, segments.CLOCK_OFFSETS_SQL),
    (health.redelivery_report, health.REDELIVERIES_SQL),
    (health.topic_backlog, health.TOPIC_BACKLOG_SQL),
    (health.delivery_lag, health.DELIVERY_LAG_SQL),
    (health.host_silences, health.HOST_SILENCES_SQL),
    (health.late_rows_by_shard, health.LATE_ROWS_SQL),
    (health.reboots, health.REBOOTS_SQL),
    (health.memory_kills, health.MEMORY_KILLS_SQL),
    (health.crash_loops, health.CRASH_LOOPS_SQL),
    (volume.search_logs, volume.TIMEOUT_ROWS_SQL),
    (volume.volume_rollup, volume.VOLUME_ROLLUP_SQL),
    (volume.noisiest_hosts, volume.NOISIEST_HOSTS_SQL),
    (volume.message_templates, volume.MESSAGE_TEMPLATES_SQL),
    (volume.volume_spikes, volume.VOLUME_SPIKES_SQL),
    (volume.approx_frequent_messages, volume.FREQUENT_MESSAGES_SQL),
    (volume.web_request_report, volume.TRAFFIC_BY_SECTION_SQL),
    (security.failed_logins_by_source, security.FAILED_LOGINS_BY_SOURCE_SQL),
    (security.logins_after_failures, security.SUSPICIOUS_LOGINS_SQL),
    (security.ban_intervals, security.BAN_INTERVALS_SQL),
    (security.failures_while_banned, security.PREVENTABLE_FAILURES_SQL),
    (security.port_scans, security.PORT_SCANS_SQL),
    (security.login_sessions, security.LOGIN_SESSIONS_SQL),
    (security.sudo_audit, security.SUDO_AUDIT_SQL),
    (security.login_components, security.LOGIN_COMPONENTS_SQL),
    (security.lateral_reach, security.LATERAL_REACH_SQL),
    (security.jump_host_rank, security.JUMP_HOST_RANK_SQL),
    (monitoring.stream_hourly_volume, monitoring.HOURLY_VOLUME_SQL),
    (monitoring.stream_bad_payload_alerts, monitoring.BAD_PAYLOAD_WINDOWS_SQL),
    (monitoring.stream_host_last_seen, monitoring.HOST_LAST_SEEN_SQL),
    (monitoring.stream_attack_sessions, monitoring.ATTACK_SESSIONS_SQL),
    (monitoring.stream_ban_evidence, monitoring.BAN_EVIDENCE_SQL),
    (monitoring.stream_throttled_alerts, monitoring.THROTTLED_ALERTS_SQL),
    (learning.score_unusual_host_days, learning.HOST_DAY_SURPRISE_SQL),
]
parametrize_runs = pytest.mark.parametrize(
    "run, sql", RUNS, ids=[run.__name__ for run, _ in RUNS]
)


def compare_in_reset_session(sessions, run, sql, data_dir):
    """Compare a run with its SQL in a reset session. It must not rely on leftover config or the initial time zone."""
    session = sessions.get()
    try:
        session.sql("RESET")
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert_matches_sql(run(session, data_dir), sql, data_dir)
    finally:
        sessions.put(session)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single run over small tables leaves most cores idle.

    Sessions are pooled because Spark never releases a session that has run a streaming query.
    """
    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [
        (case["run"], case["sql"], request.getfixturevalue(f"{case['data_dir']}_dir"))
        for case in selected
    ]
    pool = ThreadPoolExecutor(PARALLEL_RUNS)
    sessions = SimpleQueue()
    for _ in range(PARALLEL_RUNS):
        sessions.put(spark.newSession())
    yield {
        case: pool.submit(compare_in_reset_session, sessions, *case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_runs
def test_run_matches_reference_sql(comparisons, data_dir, run, sql):
    comparisons[run, sql, data_dir].result()


@parametrize_runs
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_dir, run, sql):
    with connect_duckdb(awkward_dir) as connection:
        assert connection.sql(sql).fetchall()
