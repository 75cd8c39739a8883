"""Security reports for attack detection and access auditing across the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.analysis import access, attacks
from logweir.plans.loading import HISTORY_SQL
from logweir.plans.shipping import RECORDS_SQL
from logweir.plans.workspace import Workspace
from logweir.sources.tables import read_table


def failures_sql(logs_sql: str) -> str:
    """Build SQL that extracts failed password attempts from `logs_sql`."""
    return f"""
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(message, '^Failed password for (invalid user )?([^ ]+) from ([^ ]+) port ',
                                        ['invalid', 'user_name', 'source']))
        FROM ({logs_sql}) WHERE ident = 'sshd'
    ) WHERE source <> ''
    """


def ban_events_sql(logs_sql: str) -> str:
    """Build SQL that extracts ban and unban events with a non-null host and timestamp from `logs_sql`."""
    return rf"""
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(message, '^[^ ]+ \[([^ ]+)\] (Ban|Unban) ([^ ]+)$', ['jail', 'kind', 'source']))
        FROM ({logs_sql}) WHERE ident = 'fail2ban.actions' AND host IS NOT NULL AND time_stamp IS NOT NULL
    ) WHERE source <> ''
    """


FAILURES_SQL = failures_sql(HISTORY_SQL)

LOGINS_SQL = f"""
SELECT * FROM (
    SELECT *, unnest(regexp_extract(message, '^Accepted [^ ]+ for ([^ ]+) from ([^ ]+) port ', ['user_name', 'source']))
    FROM ({HISTORY_SQL}) WHERE ident = 'sshd' AND host IS NOT NULL
) WHERE source <> ''
"""

HOPS_SQL = f"""
SELECT source, host, time_stamp FROM ({LOGINS_SQL}) WHERE source <> host AND source IN (SELECT host FROM log_history)
"""


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_history")


def failed_logins_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed password attempts across the fleet by source address."""
    return attacks.failed_logins_by_source(_read_history(spark, data_dir))


FAILED_LOGINS_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS failures, count(*) FILTER (invalid <> '') AS invalid_user_failures,
       count(DISTINCT user_name) AS user_count, count(DISTINCT host) AS host_count,
       min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM ({FAILURES_SQL}) GROUP BY source
"""


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of attack sources and estimate daily and weekly distinct counts from the sketches alone."""
    summaries = Workspace(spark).table(
        "source_summaries", attacks.SOURCE_SUMMARY_SCHEMA
    )
    summaries.append(attacks.summarise_sources(_read_history(spark, data_dir)))
    return attacks.estimate_distinct_sources(summaries.read())


def logins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that follow a burst of failed password attempts from the same source."""
    return attacks.logins_after_failures(_read_history(spark, data_dir))


SUSPICIOUS_LOGINS_SQL = f"""
SELECT l.*, count(*) AS failures
FROM (SELECT DISTINCT host, time_stamp AS login_at, user_name, source FROM ({LOGINS_SQL})) l
JOIN ({FAILURES_SQL}) f ON f.host = l.host AND f.source = l.source
    AND f.time_stamp BETWEEN l.login_at - INTERVAL 600 SECOND AND l.login_at
GROUP BY ALL HAVING count(*) >= 5
"""


def ban_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of each ban by host, jail and source."""
    return attacks.ban_intervals(_read_history(spark, data_dir))


BAN_INTERVALS_SQL = f"""
SELECT host, jail, source, time_stamp AS banned_at,
       CASE lead(kind) OVER w WHEN 'Unban' THEN lead(time_stamp) OVER w END AS unbanned_at,
       date_sub('second', time_stamp, unbanned_at) AS ban_seconds
FROM (SELECT DISTINCT host, jail, source, time_stamp, kind FROM ({ban_events_sql(HISTORY_SQL)}))
WINDOW w AS (PARTITION BY host, jail, source ORDER BY time_stamp, kind DESC) QUALIFY kind = 'Ban'
"""


def failures_while_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed password attempts that a fleet-wide ban list would have blocked."""
    return attacks.failures_while_banned(_read_history(spark, data_dir))


PREVENTABLE_FAILURES_SQL = f"""
WITH intervals AS ({BAN_INTERVALS_SQL}), judged AS (
    SELECT source, EXISTS (
        SELECT 1 FROM intervals b WHERE b.source = f.source AND f.time_stamp > b.banned_at
            AND f.time_stamp < coalesce(b.unbanned_at, b.banned_at + INTERVAL 600 SECOND)) AS covered
    FROM ({FAILURES_SQL}) f WHERE time_stamp IS NOT NULL
)
SELECT source, bans, count(*) AS failures, count(*) FILTER (covered) AS preventable
FROM judged JOIN (SELECT source, count(*) AS bans FROM intervals GROUP BY source) USING (source) GROUP BY ALL
"""


def port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe many ports or hosts within an hour."""
    return attacks.port_scans(_read_history(spark, data_dir))


PORT_SCANS_SQL = rf"""
WITH probes AS (
    SELECT host, date_trunc('hour', time_stamp) AS hour_start, string_split(message, ' ') AS words,
           list_filter(words, lambda w: w LIKE 'SRC=_%')[1][5:] AS source,
           list_filter(words, lambda w: regexp_full_match(w, 'DPT=\d{{1,5}}'))[1][5:]::INT AS port
    FROM ({HISTORY_SQL}) WHERE ident = 'kernel' AND host IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT source, hour_start, count(DISTINCT (host, port)) AS target_count, count(DISTINCT host) AS host_count,
       count(DISTINCT port) AS port_count
FROM probes WHERE source IS NOT NULL AND port IS NOT NULL GROUP BY ALL HAVING target_count >= 10
"""


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct SSH login sessions from the raw auth log."""
    return access.login_sessions(read_table(spark, data_dir, "log_lines"))


LOGIN_SESSIONS_SQL = rf"""
WITH events AS (
    SELECT *, unnest(regexp_extract(message, '^pam_unix\(sshd:session\): session (opened|closed) for user ([^ ]+)',
                                    ['kind', 'user_name']))
    FROM ({RECORDS_SQL}) WHERE tag = 'system.auth' AND ident = 'sshd' AND pid IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT line_id, source_host, pid, user_name, time_stamp AS opened_at,
       CASE lead(kind) OVER w WHEN 'closed' THEN lead(time_stamp) OVER w END AS closed_at,
       date_sub('second', time_stamp, closed_at) AS session_seconds
FROM events WHERE kind <> ''
WINDOW w AS (PARTITION BY source_host, pid, user_name ORDER BY time_stamp, line_id) QUALIFY kind = 'opened'
"""


def sudo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sudo attempts and denials by user, target user and program."""
    return access.sudo_audit(_read_history(spark, data_dir))


SUDO_AUDIT_SQL = rf"""
WITH commands AS (
    SELECT *, regexp_extract(message, '^([^ ]+) : ', 1) AS user_name, substr(message, length(user_name) + 4) AS rest,
           regexp_extract(rest, ' ; USER=([^ ]+) ; COMMAND=([^ ]+)', ['target', 'program']) AS g
    FROM ({HISTORY_SQL}) WHERE ident = 'sudo'
)
SELECT user_name, g.target AS target_user, replace(g.program, '\/', '/') AS program, count(*) AS attempts,
       count(*) FILTER (NOT starts_with(rest, 'TTY=')) AS refusals, count(DISTINCT host) AS host_count,
       max(time_stamp) AS last_seen
FROM commands WHERE user_name <> '' AND g.program <> '' GROUP BY ALL
"""


def login_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the host-to-host login graph."""
    return access.login_components(_read_history(spark, data_dir))


LOGIN_COMPONENTS_SQL = f"""
WITH RECURSIVE hops AS ({HOPS_SQL}),
links AS (SELECT source AS a, host AS b FROM hops UNION SELECT host, source FROM hops),
linked AS (SELECT a AS host, a AS other FROM links UNION SELECT host, b FROM linked JOIN links ON a = other)
SELECT host, min(other) AS component, count(*) AS component_size FROM linked GROUP BY host
"""


def lateral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable by lateral movement after a suspicious login, with the earliest time for each."""
    return access.lateral_reach(_read_history(spark, data_dir))


LATERAL_REACH_SQL = f"""
WITH RECURSIVE hops AS MATERIALIZED ({HOPS_SQL}), visits AS (
    SELECT host, login_at AS reached_at, true AS is_entry FROM ({SUSPICIOUS_LOGINS_SQL})
    UNION
    SELECT h.host, h.time_stamp, false FROM visits v JOIN hops h ON h.source = v.host AND h.time_stamp >= v.reached_at
)
SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY host ORDER BY reached_at, is_entry DESC) = 1
"""


def jump_host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts with PageRank on the reversed login graph to identify jump hosts."""
    return access.jump_host_rank(_read_history(spark, data_dir))


JUMP_HOST_RANK_SQL = f"""
WITH RECURSIVE hops AS ({HOPS_SQL}),
hosts AS (SELECT host, count(*) OVER () AS n FROM (SELECT host FROM hops UNION SELECT source FROM hops)),
moves AS MATERIALIZED (
    SELECT host AS giver, source AS taker, 1 / count(*) OVER (PARTITION BY host) AS share FROM hops
    UNION ALL SELECT a.host, b.host, 1 / a.n FROM hosts a, hosts b WHERE a.host NOT IN (SELECT host FROM hops)
    UNION ALL SELECT host, host, 0 FROM hosts
), scores AS (
    SELECT 0 AS step, host, n, 1 / n AS score FROM hosts
    UNION ALL
    SELECT step + 1, taker, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN moves ON giver = host WHERE step < 20 GROUP BY step, taker, n
)
SELECT host, score FROM scores WHERE step = 20
"""
