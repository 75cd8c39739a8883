"""Log segment transformations that line-by-line parsing cannot handle, and log collection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.analysis import collection
from logweir.functions.tags import SYSTEM_TAGS
from logweir.operators import records, segments
from logweir.plans.shipping import (
    LINES_SQL,
    PARSED_SQL,
    RECORDS_SQL,
    ROUTES_SQL,
    TAG_MATCHES_SQL,
    ZONED_TIMES_SQL,
)
from logweir.sources.tables import read_table


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def resume_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unread lines, resuming from the offsets saved by previous per-machine readers."""
    unread = segments.unread_lines(
        _read_lines(spark, data_dir), read_table(spark, data_dir, "read_positions")
    )
    return unread.select("line_id", "segment_id", "resumed_at", "tag", "line")


UNREAD_LINES_SQL = """
WITH positions AS (
    SELECT segment_id, first(read_bytes ORDER BY saved_at DESC, read_bytes DESC) AS read_bytes
    FROM read_positions WHERE read_bytes IS NOT NULL GROUP BY segment_id
)
SELECT line_id, segment_id, coalesce(read_bytes, 0) AS resumed_at, tag, line
FROM log_lines LEFT JOIN positions USING (segment_id) WHERE byte_offset >= resumed_at
"""


def recover_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fail2ban lines that start with a full date, which the syslog parser rejects."""
    recovered = records.recover_dated_lines(_read_lines(spark, data_dir))
    return recovered.select(
        "line_id", "source_host", "time_stamp", "ident", "pid", "message"
    )


DATED_LINES_SQL = r"""
WITH split AS (
    SELECT *, regexp_extract(line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) '
        || '([A-Za-z0-9_/.-]+) *(?:\[(\d+)\])?: *(.*)$', ['time', 'ident', 'pid', 'message']) AS g
    FROM log_lines WHERE tag = 'system.fail2ban'
)
SELECT line_id, source_host, try_strptime(g.time, '%Y-%m-%d %H:%M:%S,%g') AS time_stamp, g.ident AS ident,
       nullif(g.pid, '') AS pid, g.message AS message
FROM split WHERE g.time <> ''
"""


def join_continuation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build multiline records by appending indented lines, such as stack traces, to the record's first line."""
    return segments.join_continuation_lines(_read_lines(spark, data_dir))


JOINED_RECORDS_SQL = r"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT regexp_matches(line, '^[ \t]'))
              OVER (PARTITION BY segment_id ORDER BY byte_offset, line_id) AS record
    FROM log_lines
)
SELECT first(line_id ORDER BY byte_offset, line_id) AS line_id, count(*) AS line_count,
       string_agg(line, chr(10) ORDER BY byte_offset, line_id) AS record_text
FROM numbered GROUP BY segment_id, record
"""


def resolve_repeat_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each record's occurrences, including those in syslog's "last message repeated N times" notices."""
    return segments.resolve_repeat_notices(
        records.syslog_records(_read_lines(spark, data_dir))
    )


OCCURRENCES_SQL = rf"""
WITH marked AS (
    SELECT *, CASE WHEN ident IS NULL THEN
        try_cast(regexp_extract(message, '^last message repeated (\d{{1,9}}) times$', 1) AS BIGINT) END AS repeats
    FROM ({RECORDS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (repeats IS NULL) OVER (PARTITION BY segment_id ORDER BY byte_offset, line_id) AS record
    FROM marked
)
SELECT line_id, ident, message,
       sum(coalesce(repeats, 1)) OVER (PARTITION BY segment_id, record)::BIGINT AS occurrences
FROM numbered QUALIFY repeats IS NULL
"""


def drop_mirrored_kernel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the kernel log and syslog, dropping syslog's duplicates of kernel lines."""
    return segments.drop_mirrored_lines(_read_lines(spark, data_dir))


UNMIRRORED_LINES_SQL = """
SELECT source_host, tag, line FROM log_lines WHERE tag IN ('system.kern', 'system.syslog')
EXCEPT ALL
SELECT source_host, 'system.syslog', line FROM log_lines WHERE tag = 'system.kern'
"""


def lines_around_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines containing "out of memory", with two lines of context before and after each match."""
    search_results = segments.search_lines_with_context(
        _read_lines(spark, data_dir), "out of memory"
    )
    return search_results.select(
        "line_id", "segment_id", "source_host", "line", "is_hit"
    )


MATCH_CONTEXT_SQL = """
SELECT line_id, segment_id, source_host, line, contains(lower(line), 'out of memory') AS is_hit
FROM log_lines
QUALIFY max(is_hit) OVER (
    PARTITION BY segment_id ORDER BY byte_offset, line_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""


def source_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the shipper would drop or leave without a timestamp, per machine and source."""
    return collection.source_parse_report(_read_lines(spark, data_dir))


SOURCE_PARSE_REPORT_SQL = f"""
SELECT source_host, tag, count(*) AS line_count, count(*) FILTER (NOT matched) AS unmatched_lines,
       count(*) FILTER (matched AND time_stamp IS NULL) AS untimed_lines,
       count(*) FILTER (host <> source_host) AS other_host_lines
FROM ({PARSED_SQL}) GROUP BY ALL
"""


def unmatched_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines that the shipper would drop by source and reason, with an example of each."""
    return collection.unmatched_line_reasons(_read_lines(spark, data_dir))


UNMATCHED_REASONS_SQL = rf"""
SELECT tag,
       CASE WHEN trim(line, ' ' || chr(9) || chr(13)) = '' THEN 'blank'
            WHEN line[1] IN (' ', chr(9)) THEN 'continuation'
            WHEN regexp_matches(line, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d,\d{{3}} [\w/.-]+ *(\[\d+\])?:') THEN 'dated'
            WHEN regexp_matches(line, '^<\d\d?\d?>') THEN 'priority prefix'
            WHEN regexp_full_match(line, '[A-Z][a-z][a-z] +\d\d? [\d:]{{0,8}}( [^ ]*)?') THEN 'cut short'
            ELSE 'other' END AS reason,
       count(*) AS line_count, count(DISTINCT source_host) AS machine_count, min(line) AS example
FROM ({PARSED_SQL}) WHERE NOT matched GROUP BY ALL
"""


def segment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing bytes and duplicate lines in the collected segments, per machine and source."""
    return collection.segment_gaps(_read_lines(spark, data_dir))


SEGMENT_GAPS_SQL = """
WITH compared AS (
    SELECT source_host, tag, byte_offset = lag(byte_offset) OVER w AS is_repeated,
           byte_offset - coalesce(lag(byte_offset + strlen(line) + 1) OVER w, if(byte_offset = 3, 3, 0)) AS missing
    FROM log_lines WINDOW w AS (PARTITION BY segment_id ORDER BY byte_offset, line_id)
)
SELECT source_host, tag, count(*) AS line_count, count(*) FILTER (missing > 0) AS gaps,
       sum(greatest(missing, 0))::BIGINT AS missing_bytes, count(*) FILTER (is_repeated) AS repeated_lines
FROM compared GROUP BY ALL
"""


def reader_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and oldest modification time of the unread backlog, per machine and source."""
    return collection.reader_backlog(
        _read_lines(spark, data_dir), read_table(spark, data_dir, "read_positions")
    )


READER_BACKLOG_SQL = f"""
SELECT source_host, tag, count(DISTINCT segment_id) AS unread_segments, count(*) AS unread_lines,
       sum(strlen(line) + 1)::BIGINT AS unread_bytes, min(modified_at) AS waiting_since
FROM ({LINES_SQL}) SEMI JOIN ({UNREAD_LINES_SQL}) USING (line_id) GROUP BY ALL
"""


def route_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines matched and routed by each rule, and identify the earlier rule that shadows it most."""
    return collection.route_rule_usage(
        _read_lines(spark, data_dir), read_table(spark, data_dir, "route_rules")
    )


RULE_USAGE_SQL = f"""
WITH contests AS (
    SELECT r.rule_id, nullif(taken.rule_id, r.rule_id) AS rival, count(*) AS n
    FROM ({ROUTES_SQL}) taken JOIN log_lines USING (line_id) JOIN route_rules r USING (rule_set)
    WHERE {TAG_MATCHES_SQL} GROUP BY ALL
)
SELECT rule_id, rule_set, tag_pattern, route, coalesce(sum(n), 0)::BIGINT AS fitting_lines,
       coalesce(sum(n) FILTER (rival IS NULL), 0)::BIGINT AS routed_lines,
       first(rival ORDER BY n DESC, rival) FILTER (rival IS NOT NULL) AS shadowed_by
FROM route_rules LEFT JOIN contests USING (rule_id) GROUP BY ALL
"""


def fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report configured machines with no logs, unknown machines with logs, and each machine's missing sources."""
    return collection.fleet_coverage(
        _read_lines(spark, data_dir), read_table(spark, data_dir, "machines")
    )


FLEET_COVERAGE_SQL = f"""
WITH logging AS (
    SELECT source_host, count(*) AS lines, max(modified_at) AS last_modified, list(DISTINCT tag) AS tags
    FROM ({LINES_SQL}) GROUP BY source_host
)
SELECT source_host, m.source_host IS NOT NULL AS listed, coalesce(lines, 0) AS line_count, last_modified,
       array_to_string(list_filter({list(SYSTEM_TAGS)}, lambda t: NOT list_contains(coalesce(tags, []), t)), ',')
           AS missing_sources
FROM machines m FULL JOIN logging USING (source_host)
"""


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's clock offset from its configured time zone."""
    return collection.clock_offsets(
        _read_lines(spark, data_dir), read_table(spark, data_dir, "machines")
    )


CLOCK_OFFSETS_SQL = f"""
WITH last_records AS (
    SELECT source_host, time_zone,
           15 * floor((date_diff('second', modified_at, time_stamp) + 450) / 900)::BIGINT AS offset_minutes
    FROM ({ZONED_TIMES_SQL}) JOIN ({LINES_SQL}) USING (line_id) WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_host, segment_id ORDER BY byte_offset DESC, line_id DESC) = 1
), votes AS (SELECT *, count(*) AS n FROM last_records GROUP BY ALL)
SELECT source_host, time_zone, first(offset_minutes ORDER BY n DESC, offset_minutes) AS offset_minutes,
       sum(n)::BIGINT AS segments, max(n) AS agreeing_segments
FROM votes GROUP BY ALL
"""
