"""Log history search and log volume reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.analysis import volume, web
from logweir.plans.loading import HISTORY_SQL
from logweir.plans.maintenance import IS_ERROR_ROW_SQL, unescape_sql
from logweir.plans.workspace import Workspace
from logweir.schemas import LOG_COLUMNS
from logweir.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_history")


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log history partitioned by shard, then search a two-week range for timeouts."""
    history_df = Workspace(spark).stored_history(data_dir).read()
    return volume.search_logs(history_df, "timeout", "20231208", "20231221").select(
        "shard", *LOG_COLUMNS
    )


TIMEOUT_ROWS_SQL = f"""
SELECT * FROM ({HISTORY_SQL})
WHERE shard BETWEEN '20231208' AND '20231221' AND contains(translate(message, 'TIMEOU', 'timeou'), 'timeout')
"""


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log volume by day, environment, role and service for cost and capacity planning."""
    return volume.volume_rollup(_read_history(spark, data_dir))


VOLUME_ROLLUP_SQL = """
SELECT (4 - bit_count(grouping(shard, environment, role, ident)))::INT AS depth, shard, environment, role, ident,
       count(*) AS row_count, coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
       count(DISTINCT host) AS host_count
FROM log_history GROUP BY ROLLUP (shard, environment, role, ident)
"""


def noisiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by row count per day, with each host's highest-volume service."""
    return volume.noisiest_hosts(_read_history(spark, data_dir))


NOISIEST_HOSTS_SQL = f"""
WITH idents AS (
    SELECT shard, host, ident, count(*) AS n FROM log_history
    WHERE host IS NOT NULL AND NOT {IS_ERROR_ROW_SQL} GROUP BY ALL
), hosts AS (
    SELECT shard, host, sum(n)::BIGINT AS row_count,
           first(ident ORDER BY n DESC, ident) FILTER (ident IS NOT NULL) AS top_ident
    FROM idents GROUP BY ALL
)
SELECT shard, (row_number() OVER (PARTITION BY shard ORDER BY row_count DESC, host))::INT AS place, host,
       row_count, row_count / sum(row_count) OVER (PARTITION BY shard) AS share, top_ident
FROM hosts QUALIFY place <= 10
"""


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages into templates by masking tokens that contain digits, and flag new templates."""
    return volume.message_templates(_read_history(spark, data_dir))


MESSAGE_TEMPLATES_SQL = f"""
SELECT ident, regexp_replace(message, '[^ ]*[0-9][^ ]*', '<*>', 'g') AS template, count(*) AS row_count,
       count(DISTINCT host) AS host_count, min(shard) AS first_shard, max(shard) AS last_shard,
       min(shard) = (SELECT max(shard) FROM log_history) AS is_new
FROM log_history WHERE message IS NOT NULL AND NOT {IS_ERROR_ROW_SQL} GROUP BY ident, template
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in each role's log volume relative to the preceding 24 hours."""
    return volume.volume_spikes(_read_history(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH hours AS (
    SELECT role, date_trunc('hour', time_stamp) AS hour_start, count(*) AS row_count
    FROM ({HISTORY_SQL}) WHERE role IS NOT NULL AND time_stamp IS NOT NULL GROUP BY ALL
)
SELECT h.*, coalesce(sum(p.row_count), 0)::BIGINT AS previous_rows
FROM hours h LEFT JOIN hours p
    ON p.role = h.role AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start
GROUP BY h.role, h.hour_start, h.row_count HAVING h.row_count >= 20 AND 8 * h.row_count > previous_rows
"""


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent messages, which are candidates for filtering at the source."""
    return volume.frequent_messages(_read_history(spark, data_dir)).withColumnRenamed(
        "row_count", "estimated_rows"
    )


FREQUENT_MESSAGES_SQL = f"""
WITH counts AS (
    SELECT ident, message, count(*) AS estimated_rows FROM log_history
    WHERE message IS NOT NULL AND NOT {IS_ERROR_ROW_SQL} GROUP BY ALL
)
SELECT * FROM counts QUALIFY 1000 * estimated_rows >= sum(estimated_rows) OVER ()
"""


def web_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web requests into a typed table, then report daily traffic and latency per site section."""
    table = Workspace(spark).table("requests", web.REQUEST_SCHEMA, "shard")
    table.replace(
        web.parse_web_requests(_read_history(spark, data_dir)).hint(
            "rebalance", "shard"
        )
    )
    return web.traffic_by_section(table.read())


TRAFFIC_BY_SECTION_SQL = f"""
WITH split AS (
    SELECT time_stamp::DATE AS request_day, environment, unnest(regexp_extract({unescape_sql("message")},
        '^([^ ]+) "[A-Z]+ /([^ /?]*)[^ ]* HTTP/[0-9.]+" ([0-9]{{3}}) ([0-9]{{1,10}}) ([0-9]{{1,10}})ms',
        ['client', 'section', 'status', 'bytes', 'duration']))
    FROM ({HISTORY_SQL}) WHERE ident = 'webd'
)
SELECT request_day, environment, section, count(*) AS requests, count(DISTINCT client) AS client_count,
       count(*) FILTER (status LIKE '4%') AS client_errors, count(*) FILTER (status LIKE '5%') AS server_errors,
       sum(bytes::BIGINT)::BIGINT AS bytes_sent, list_sort(list(duration::BIGINT))[(requests + 1) // 2] AS p50_ms,
       list_sort(list(duration::BIGINT))[(99 * requests + 99) // 100] AS p99_ms
FROM split WHERE client <> '' GROUP BY request_day, environment, section
"""
