"""Health reports for log delivery and machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.analysis import delivery, reliability
from logweir.plans.loading import HISTORY_SQL
from logweir.plans.payloads import DELIVERIES_SQL, FORMATTED_SQL
from logweir.plans.shipping import RECORDS_SQL
from logweir.sources.tables import read_table

LAGS_SQL = f"""
SELECT host, received_at, floor((epoch_us(received_at) - epoch_us(time_stamp)) * 0.001)::BIGINT AS lag_ms
FROM ({FORMATTED_SQL}) WHERE time_stamp IS NOT NULL
"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-loader latency per host, which exposes backlogs and clock skew."""
    return delivery.delivery_lag(read_table(spark, data_dir, "topic_messages"))


DELIVERY_LAG_SQL = f"""
WITH hosts AS (SELECT host, count(*) AS n, list(lag_ms ORDER BY lag_ms) AS lags FROM ({LAGS_SQL}) GROUP BY host)
SELECT host, n AS deliveries, lags[1] AS min_ms, lags[(50 * n + 99) // 100] AS p50_ms,
       lags[(95 * n + 99) // 100] AS p95_ms, lags[(99 * n + 99) // 100] AS p99_ms, lags[n] AS max_ms
FROM hosts
"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of event-to-loader latency across all hosts."""
    return delivery.approx_lag_quantiles(read_table(spark, data_dir, "topic_messages"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily redelivery counts and the longest delay since a message's first delivery."""
    return delivery.redelivery_report(read_table(spark, data_dir, "topic_messages"))


REDELIVERIES_SQL = f"""
WITH numbered AS (
    SELECT received_at, row_number() OVER w AS attempt, first(received_at) OVER w AS first_received
    FROM ({DELIVERIES_SQL}) WINDOW w AS (PARTITION BY message_id, payload ORDER BY received_at)
)
SELECT first_received::DATE AS receipt_day, count(*) FILTER (attempt = 1) AS messages,
       count(*) FILTER (attempt = 2) AS redelivered_messages, count(*) FILTER (attempt > 1) AS redeliveries,
       max(date_sub('second', first_received, received_at)) AS longest_delay_seconds
FROM numbered GROUP BY ALL
"""


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's backlog size and longest wait time per hour."""
    return delivery.topic_backlog(read_table(spark, data_dir, "topic_messages"))


TOPIC_BACKLOG_SQL = f"""
WITH messages AS (
    SELECT min(published_at) AS sent, greatest(sent, min(received_at)) AS taken
    FROM ({DELIVERIES_SQL}) GROUP BY message_id
), events AS (
    SELECT date_trunc('second', sent) AS moment, 1 AS step, NULL AS wait FROM messages
    UNION ALL SELECT date_trunc('second', taken), -1, date_sub('second', sent, taken) FROM messages
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY moment) AS closing, closing - sum(step) OVER (PARTITION BY moment) AS opening
    FROM events
)
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS published,
       count(*) FILTER (step = -1) AS received, max(greatest(opening, closing))::BIGINT AS peak_backlog,
       last(closing ORDER BY moment)::BIGINT AS end_backlog, max(wait) AS longest_wait_seconds
FROM levels GROUP BY ALL
"""


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than twelve hours in which a host published no messages."""
    return delivery.host_inactivity_gaps(read_table(spark, data_dir, "topic_messages"))


HOST_SILENCES_SQL = f"""
SELECT host, lag(published_at) OVER (PARTITION BY host ORDER BY published_at) AS silent_from,
       published_at AS silent_until, date_sub('second', silent_from, published_at) AS silent_seconds
FROM ({FORMATTED_SQL}) WHERE status = 'ok' AND host IS NOT NULL
QUALIFY published_at > silent_from + INTERVAL 12 HOUR
"""


def late_rows_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shard's rows by the number of days between event date and shard date."""
    return delivery.late_rows_by_shard(read_table(spark, data_dir, "log_history"))


LATE_ROWS_SQL = f"""
WITH counts AS (
    SELECT shard, (strptime(shard, '%Y%m%d')::DATE - time_stamp::DATE)::INT AS days_late, count(*) AS row_count
    FROM ({HISTORY_SQL}) GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY shard) AS share FROM counts
"""


def reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect machine reboots from the uptime in kernel messages."""
    return reliability.reboots(read_table(spark, data_dir, "log_lines"))


REBOOTS_SQL = rf"""
WITH readings AS (
    SELECT DISTINCT source_host, time_stamp AS seen_at, (1000000 * try_cast(
        regexp_extract(message, '^\[ *(\d{{1,10}}\.\d{{6}})\]', 1) AS DECIMAL(24, 6)))::BIGINT AS uptime_micros
    FROM ({RECORDS_SQL}) WHERE tag = 'system.kern' AND time_stamp IS NOT NULL AND uptime_micros IS NOT NULL
)
SELECT *, lag(seen_at) OVER w AS previous_seen_at, lag(uptime_micros) OVER w AS previous_uptime_micros
FROM readings WINDOW w AS (PARTITION BY source_host ORDER BY seen_at, uptime_micros)
QUALIFY uptime_micros < previous_uptime_micros
"""


def memory_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize kernel out-of-memory (OOM) kills by role and program."""
    return reliability.memory_kills(read_table(spark, data_dir, "log_history"))


MEMORY_KILLS_SQL = rf"""
SELECT role, regexp_extract(message, 'Out of memory: Killed process \d+ \(([^)]+)\)', 1) AS program,
       count(DISTINCT (host, time_stamp, message)) AS kills, count(DISTINCT host) AS host_count,
       max(time_stamp) AS last_kill
FROM ({HISTORY_SQL}) WHERE ident = 'kernel' AND program <> '' GROUP BY ALL
"""


def crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crash loops per host and service."""
    return reliability.crash_loops(read_table(spark, data_dir, "log_history"))


CRASH_LOOPS_SQL = rf"""
WITH crashes AS (
    SELECT DISTINCT host, time_stamp,
           regexp_extract(message, '^service ([^ ]+) exited with status \d*[1-9]\d*$', 1) AS service
    FROM ({HISTORY_SQL}) WHERE ident = 'init' AND host IS NOT NULL AND time_stamp IS NOT NULL AND service <> ''
), marked AS (
    SELECT *, time_stamp > INTERVAL 300 SECOND
        + lag(time_stamp) OVER (PARTITION BY host, service ORDER BY time_stamp) AS starts
    FROM crashes
), runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY host, service ORDER BY time_stamp) AS run FROM marked
)
SELECT host, service, min(time_stamp) AS first_crash, max(time_stamp) AS last_crash, count(*) AS crashes
FROM runs GROUP BY host, service, run HAVING count(*) >= 3
"""
