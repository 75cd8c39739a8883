"""Streaming monitors, each run over a recorded topic until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.plans.payloads import DECODED_SQL, DELIVERIES_SQL, FORMATTED_SQL
from logweir.plans.security import ban_events_sql, failures_sql
from logweir.plans.workspace import Workspace
from logweir.sinks.control import supervise
from logweir.sources.tables import read_table, stream_table
from logweir.streaming import alerts, attacks, monitors
from logweir.streaming.replay import replay_in_order


def _run_monitor_to_completion(
    monitor: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run `monitor` over the entire topic and return its output table."""
    workspace = Workspace(spark)
    deliveries = stream_table(spark, data_dir, "topic_messages")
    table = workspace.table_name("summary")
    supervise(
        monitor(deliveries, table, workspace.checkpoint("monitor"), interval=None)
    )
    return spark.table(table).drop("bucket")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly log volume by environment and role, with no cutoff for late data."""
    return _run_monitor_to_completion(monitors.track_hourly_volume, spark, data_dir)


HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', time_stamp) AS hour_start, environment, role, count(*) AS row_count,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes
FROM ({FORMATTED_SQL}) WHERE status = 'ok' GROUP BY ALL
"""


def stream_bad_payload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the invalid payload rate over one-hour sliding windows to detect broken publishers."""
    return _run_monitor_to_completion(monitors.watch_bad_payloads, spark, data_dir)


BAD_PAYLOAD_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(age) AS window_start, count(*) AS deliveries,
       count(*) FILTER (status <> 'ok') AS bad_payloads, bad_payloads >= 3 AND 10 * bad_payloads >= deliveries AS alert
FROM (SELECT received_at, status, unnest([0, 15, 30, 45]) AS age FROM ({DECODED_SQL})) GROUP BY window_start
"""


def stream_host_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each host and flag inactive hosts."""
    return monitors.flag_quiet_hosts(
        _run_monitor_to_completion(monitors.track_hosts, spark, data_dir)
    )


HOST_LAST_SEEN_SQL = f"""
SELECT host, received_at AS last_received, environment, role, count(*) OVER (PARTITION BY host) AS row_count,
       received_at + INTERVAL 12 HOUR < (SELECT max(received_at) FROM ({DELIVERIES_SQL})) AS quiet
FROM ({FORMATTED_SQL}) WHERE status = 'ok' AND host IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host ORDER BY received_at DESC, delivery_id DESC) = 1
"""


def stream_new_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect message templates in the stream that are absent from their service's log history."""
    monitor = partial(
        monitors.watch_new_templates, history=read_table(spark, data_dir, "log_history")
    )
    return _run_monitor_to_completion(monitor, spark, data_dir)


def stream_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed passwords grouped into attack sessions per source as they arrive."""
    return attacks.attack_sessions(
        _run_monitor_to_completion(attacks.track_attack_sessions, spark, data_dir)
    )


ATTACK_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT source, host, time_stamp,
           time_stamp > INTERVAL 600 SECOND + lag(time_stamp) OVER (PARTITION BY source ORDER BY time_stamp) AS starts
    FROM ({failures_sql(FORMATTED_SQL)}) WHERE time_stamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source ORDER BY time_stamp) AS session FROM marked
)
SELECT source, min(time_stamp) AS first_failure, max(time_stamp) AS last_failure, count(*) AS failures,
       count(DISTINCT host) AS host_count
FROM numbered GROUP BY source, session
"""


def stream_ban_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed password attempts leading up to each ban in the stream."""
    return _run_monitor_to_completion(attacks.track_ban_evidence, spark, data_dir)


BAN_EVIDENCE_SQL = f"""
WITH formatted AS ({FORMATTED_SQL})
SELECT b.delivery_id, b.host, b.source, b.time_stamp AS banned_at, count(f.delivery_id) AS failures
FROM ({ban_events_sql("FROM formatted")}) b
LEFT JOIN ({failures_sql("FROM formatted")}) f ON f.host = b.host AND f.source = b.source
    AND f.time_stamp BETWEEN b.time_stamp - INTERVAL 600 SECOND AND b.time_stamp
WHERE b.kind = 'Ban' GROUP BY ALL
"""


def stream_throttled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on error messages, throttled to one alert per host and service every 15 minutes.

    The recorded files are unordered, so they are replayed in batches ordered by arrival time.
    """
    workspace = Workspace(spark)
    table = workspace.table_name("alerts")
    checkpoint = workspace.checkpoint("monitor")
    monitor = partial(
        alerts.raise_throttled_alerts,
        table=table,
        checkpoint=checkpoint,
        interval="100 milliseconds",
    )
    replay_in_order(
        read_table(spark, data_dir, "topic_messages"), monitor, workspace.path("replay")
    )
    return spark.table(table).drop("bucket")


THROTTLED_ALERTS_SQL = f"""
WITH RECURSIVE errors AS MATERIALIZED (
    SELECT delivery_id, host, ident, received_at, dense_rank() OVER (ORDER BY host, ident) AS service,
           row_number() OVER (PARTITION BY host, ident ORDER BY received_at, delivery_id) AS n
    FROM ({FORMATTED_SQL}) WHERE status = 'ok' AND starts_with(message, 'ERROR')
), scan AS (
    SELECT service, n, delivery_id, host, ident, received_at AS alert_at FROM errors WHERE n = 1
    UNION ALL
    SELECT e.service, e.n, if(e.received_at >= s.alert_at + INTERVAL 900 SECOND, e.delivery_id, s.delivery_id),
           e.host, e.ident, if(e.received_at >= s.alert_at + INTERVAL 900 SECOND, e.received_at, s.alert_at)
    FROM scan s JOIN errors e ON e.service = s.service AND e.n = s.n + 1
)
SELECT delivery_id, host, ident, alert_at, count(*) - 1 AS suppressed FROM scan GROUP BY ALL
"""
