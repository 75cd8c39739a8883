"""Plans for each stage of the log shipper and for the end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.syslog import FIELDS
from logweir.functions.tags import SYSTEM_TAGS
from logweir.operators import enrichment, records, routing
from logweir.plans.workspace import Workspace
from logweir.schemas import MACHINE_FIELDS, MESSAGE_KEYS
from logweir.sinks import topic as topic_sink
from logweir.sinks.control import supervise
from logweir.sources.tables import read_table, stream_table
from logweir.sources.topic import Topic, read_messages
from logweir.streaming import shipper

LINES_SQL = (
    "SELECT * REPLACE (modified_at AT TIME ZONE 'UTC' AS modified_at) FROM log_lines"
)
SYSTEM_LINES_SQL = f"SELECT * FROM ({LINES_SQL}) WHERE tag IN {SYSTEM_TAGS}"


def parsed_sql(lines_sql: str) -> str:
    """Build SQL that adds `matched`, the syslog fields and the UTC `time_stamp` to `lines_sql`."""
    return rf"""
    WITH split AS (
        SELECT *, regexp_extract(line, '(?s)^([A-Z][a-z]{{2}} +\d{{1,2}} \d\d:\d\d:\d\d) ([^ ]+) '
            || '(?:([A-Za-z0-9_/.-]+)(?:\[(\d+)\])?: *)?(.*)$', ['time', 'host', 'ident', 'pid', 'message']) AS g
        FROM ({lines_sql})
    ), fields AS (
        SELECT * EXCLUDE (g), coalesce(g.time <> '', false) AS matched, nullif(g.time, '') AS time,
               nullif(g.host, '') AS host, nullif(g.ident, '') AS ident, nullif(g.pid, '') AS pid,
               CASE WHEN g.time <> '' THEN g.message END AS message
        FROM split
    ), dated AS (
        SELECT *, list_transform([-1, 0, 1], lambda step: try_strptime(
            (year(modified_at) + step) || ' ' || regexp_replace(time, ' +', ' '), '%Y %b %d %H:%M:%S')) AS readings
        FROM fields
    )
    SELECT *, list_max(list_filter(readings, lambda t: t <= modified_at + INTERVAL 24 HOUR)) AS time_stamp,
           strftime(time_stamp, '%Y-%m-%dT%H:%M:%S+00:00') AS parsed_time
    FROM dated OFFSET 0
    """


def enriched_sql(lines_sql: str) -> str:
    """Build SQL that parses syslog records from `lines_sql` and enriches them with machine metadata."""
    return f"""
    SELECT r.* REPLACE (coalesce(m.host, r.host) AS host), m.environment, m.role
    FROM ({parsed_sql(lines_sql)}) r LEFT JOIN machines m ON m.source_host = r.source_host WHERE matched
    """


PARSED_SQL = parsed_sql(LINES_SQL)
RECORDS_SQL = f"SELECT * FROM ({PARSED_SQL}) WHERE matched"


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.syslog_records(read_table(spark, data_dir, "log_lines"))


def _build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    timestamped = records.add_parsed_time(_read_records(spark, data_dir))
    return records.encode_json(
        enrichment.enrich(timestamped, read_table(spark, data_dir, "machines"))
    )


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four system logs, keeping duplicates.

    Collected lines share a table, so one scan does what `sources.log_files.merge_sources` does for directories.
    """
    lines = read_table(spark, data_dir, "log_lines").select(
        "source_host", "tag", "line"
    )
    return lines.filter(F.col("tag").isin(*SYSTEM_TAGS))


MERGED_SOURCES_SQL = f"SELECT source_host, tag, line FROM ({SYSTEM_LINES_SQL})"


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into syslog fields and flag whether it matches the format."""
    return records.parse_syslog(read_table(spark, data_dir, "log_lines")).select(
        "line_id", "matched", *FIELDS
    )


SYSLOG_FIELDS_SQL = (
    f"SELECT line_id, matched, time, host, ident, pid, message FROM ({PARSED_SQL})"
)


def add_parsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's syslog timestamp to ISO 8601, inferring the missing year."""
    return records.add_parsed_time(_read_records(spark, data_dir)).select(
        "line_id", "time", "parsed_time"
    )


PARSED_TIMES_SQL = f"SELECT line_id, time, parsed_time FROM ({RECORDS_SQL})"


def add_zoned_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's local time to UTC using its machine's time zone."""
    utc_records = enrichment.add_zoned_time(
        _read_records(spark, data_dir), read_table(spark, data_dir, "machines")
    )
    return utc_records.select("line_id", "time_zone", "time_stamp")


# DuckDB resolves an ambiguous local time (DST overlap) to the later instant, so try one hour earlier first.
ZONED_TIMES_SQL = f"""
WITH zoned AS (
    SELECT line_id, modified_at, coalesce(m.time_zone, 'UTC') AS time_zone, z.name AS zone,
           unnest(readings) AS reading
    FROM ({RECORDS_SQL}) r LEFT JOIN machines m USING (source_host)
    LEFT JOIN pg_timezone_names() z ON z.name = coalesce(m.time_zone, 'UTC') AND z.name SIMILAR TO 'UTC|.*/.*'
), instants AS (
    SELECT *, timezone(zone, reading) AS later, later - INTERVAL 60 MINUTE AS earlier,
           CASE WHEN timezone(zone, earlier) = reading THEN earlier ELSE later END AT TIME ZONE 'UTC' AS instant
    FROM zoned
)
SELECT line_id, time_zone, max(instant) FILTER (instant <= modified_at + INTERVAL 24 HOUR) AS time_stamp
FROM instants GROUP BY ALL
"""


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with the host, environment and role configured for its machine."""
    enriched = enrichment.enrich(
        _read_records(spark, data_dir), read_table(spark, data_dir, "machines")
    )
    return enriched.select("line_id", *MACHINE_FIELDS)


MACHINE_VALUES_SQL = (
    f"SELECT line_id, host, environment, role FROM ({enriched_sql(LINES_SQL)})"
)


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its machine's host, environment and role as of the time it was logged."""
    machines, changes = (
        read_table(spark, data_dir, name) for name in ("machines", "machine_changes")
    )
    enriched = enrichment.enrich_as_of(
        records.add_parsed_time(_read_records(spark, data_dir)), machines, changes
    )
    return enriched.select("line_id", "change_id", *MACHINE_FIELDS)


MACHINE_VALUES_AS_OF_SQL = f"""
SELECT r.line_id, c.change_id,
       coalesce(CASE WHEN c.retired IS NULL THEN m.host WHEN NOT c.retired THEN c.host END, r.host) AS host,
       CASE WHEN c.retired IS NULL THEN m.environment WHEN NOT c.retired THEN c.environment END AS environment,
       CASE WHEN c.retired IS NULL THEN m.role WHEN NOT c.retired THEN c.role END AS role
FROM ({RECORDS_SQL}) r
LEFT JOIN machines m ON m.source_host = r.source_host
LEFT JOIN machine_changes c
    ON c.source_host = r.source_host AND c.changed_at AT TIME ZONE 'UTC' <= coalesce(r.time_stamp, r.modified_at)
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
"""


def retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each source tag through the shipper's prefix, replace and publish passes, with record counts."""
    tag_counts = (
        _read_records(spark, data_dir)
        .groupBy("tag")
        .agg(F.count("*").alias("record_count"))
    )
    return routing.trace_shipper_passes(tag_counts)


TAG_PASSES_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT tag AS source_tag, 0 AS pass_no, '' AS tag_in, '' AS action, tag AS tag_out, count(*) AS record_count
    FROM ({RECORDS_SQL}) GROUP BY tag
    UNION ALL
    SELECT source_tag, pass_no + 1, tag_out,
           CASE WHEN tag_out ^@ 'enrich' THEN 'enrich' WHEN tag_out = 'ship' THEN 'publish' ELSE 'parse_time' END,
           CASE WHEN tag_out ^@ 'enrich' THEN 'ship' WHEN tag_out <> 'ship' THEN 'enrich' || tag_out END,
           record_count
    FROM passes WHERE tag_out IS NOT NULL
)
SELECT * FROM passes WHERE pass_no > 0
"""


def route_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's route for every rule set."""
    routed = routing.route_by_rule_sets(
        *(read_table(spark, data_dir, name) for name in ("log_lines", "route_rules"))
    )
    return routed.select("line_id", "rule_set", "rule_id", "route")


TAG_MATCHES_SQL = r"""
regexp_full_match(tag, '(?s)' || replace(replace(regexp_escape(tag_pattern), '\*\*', '.*'), '\*', '[^.]*'))
"""

ROUTES_SQL = f"""
WITH fits AS (
    SELECT tag, rule_set, min(rule_id) FILTER ({TAG_MATCHES_SQL}) AS rule_id
    FROM (SELECT DISTINCT tag FROM log_lines), route_rules GROUP BY ALL
)
SELECT line_id, fits.rule_set, rule_id, route
FROM log_lines JOIN fits USING (tag) LEFT JOIN route_rules USING (rule_id)
"""


def stream_route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the stream of lines to one directory per team and read the output back."""
    workspace = Workspace(spark)
    rules = read_table(spark, data_dir, "route_rules").filter(
        F.col("rule_set") == "teams"
    )
    lines = stream_table(spark, data_dir, "log_lines")
    supervise(
        shipper.fan_out(
            lines,
            rules,
            workspace.path("routes"),
            workspace.checkpoint("fan_out"),
            interval=None,
        )
    )
    routed = shipper.read_destinations(
        spark, workspace.path("routes"), "line_id BIGINT, tag STRING, line STRING"
    )
    return routed.select("line_id", "route", "tag", "line")


TEAM_ROUTES_SQL = f"""
SELECT line_id, route, tag, line
FROM log_lines LEFT JOIN (SELECT * FROM ({ROUTES_SQL}) WHERE rule_set = 'teams') USING (line_id)
"""


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record to a JSON payload for publishing."""
    return _build_messages(spark, data_dir).select("line_id", "payload")


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records of every source in one batch, and read the topic back."""
    topic = Topic(Workspace(spark).path("topic"))
    topic_sink.publish_topic(_build_messages(spark, data_dir), topic)
    return read_messages(spark, topic.location)


ALL_MESSAGES_SQL = f"SELECT {', '.join(MESSAGE_KEYS)} FROM ({enriched_sql(LINES_SQL)})"


def ship_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the four system logs as a stream, and read the topic back."""
    workspace = Workspace(spark)
    topic = Topic(workspace.path("topic"))
    machines = read_table(spark, data_dir, "machines")
    lines = stream_table(spark, data_dir, "log_lines").filter(
        F.col("tag").isin(*SYSTEM_TAGS)
    )
    supervise(
        shipper.ship_logs(
            spark,
            lines,
            machines,
            topic,
            workspace.checkpoint("shipper"),
            interval=None,
        )
    )
    return read_messages(spark, topic.location)


SHIPPED_MESSAGES_SQL = (
    f"SELECT {', '.join(MESSAGE_KEYS)} FROM ({enriched_sql(SYSTEM_LINES_SQL)})"
)
