"""Log collection reports: coverage and data quality by machine and source."""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.aggregates import most_frequent
from logweir.functions.syslog import PRIORITY_PREFIX
from logweir.functions.tags import SYSTEM_TAGS
from logweir.functions.times import MINUTE, floor_div
from logweir.operators.enrichment import add_zoned_time
from logweir.operators.filters import filter_without_pushdown
from logweir.operators.ordered import add_lag_lead
from logweir.operators.records import (
    DATED_LINE_PATTERN,
    add_parsed_time,
    parse_syslog,
    syslog_records,
)
from logweir.operators.routing import join_matching_rules
from logweir.operators.segments import BLOCK_BYTES, LINE_ORDER, unread_lines

_QUARTER_HOUR = 15 * MINUTE

# Reasons a line fails to parse as syslog. The first matching pattern takes precedence.
_UNMATCHED_REASONS = {
    "blank": r"\A[ \t\r]*\z",
    "continuation": r"\A[ \t]",
    "dated": DATED_LINE_PATTERN,
    "priority prefix": PRIORITY_PREFIX,
    "cut short": r"\A[A-Z][a-z]{2} +[0-9]{1,2} [0-9:]{0,8}(?: [^ ]*)?\z",
}


def source_parse_report(lines: DataFrame) -> DataFrame:
    """Count lines per machine and tag that the shipper would drop, that lack a timestamp, or whose host differs."""
    records = add_parsed_time(parse_syslog(lines))
    return records.groupBy("source_host", "tag").agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("matched")).alias("unmatched_lines"),
        F.count_if(F.col("matched") & F.col("time_stamp").isNull()).alias(
            "untimed_lines"
        ),
        F.count_if(F.col("host") != F.col("source_host")).alias("other_host_lines"),
    )


def unmatched_line_reasons(lines: DataFrame) -> DataFrame:
    """Count the lines the shipper would drop by tag and reason, with a machine count and one `example` line."""
    reasons = (
        F.when(F.col("line").rlike(pattern), reason)
        for reason, pattern in _UNMATCHED_REASONS.items()
    )
    unmatched = parse_syslog(lines).filter(~F.col("matched"))
    return unmatched.groupBy(
        "tag", F.coalesce(*reasons, F.lit("other")).alias("reason")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("source_host").alias("machine_count"),
        F.min("line").alias("example"),
    )


def segment_gaps(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Report data the collector lost or duplicated per machine and tag, based on each line's byte range.

    A gap occurs when a line starts after the previous line's end. Data lost at the end of a segment is undetectable.
    """
    start_offset = F.col("byte_offset")
    byte_range = F.struct(
        start_offset.alias("start"),
        (start_offset + F.octet_length("line") + 1).alias("end"),
    )
    block = floor_div(start_offset, block_bytes)
    lines_with_previous = add_lag_lead(
        lines, ["segment_id"], LINE_ORDER, [block], byte_range, {"before": -1}
    )
    bom_end_offset = F.when(start_offset == len(codecs.BOM_UTF8), start_offset)
    missing_bytes = F.greatest(
        start_offset - F.coalesce("before.end", bom_end_offset, F.lit(0)), F.lit(0)
    )
    return lines_with_previous.groupBy("source_host", "tag").agg(
        F.count("*").alias("line_count"),
        F.count_if(missing_bytes > 0).alias("gaps"),
        F.sum(missing_bytes).alias("missing_bytes"),
        F.count_if(start_offset == F.col("before.start")).alias("repeated_lines"),
    )


def reader_backlog(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the backlog size and start time per machine and source. Readers that are caught up are omitted."""
    return (
        unread_lines(lines.withColumn("bytes", F.octet_length("line") + 1), positions)
        .groupBy("source_host", "tag")
        .agg(
            F.count_distinct("segment_id").alias("unread_segments"),
            F.count("*").alias("unread_lines"),
            F.sum("bytes").alias("unread_bytes"),
            F.min("modified_at").alias("waiting_since"),
        )
    )


def route_rule_usage(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the lines each routing rule matches and actually routes, to detect unused or misordered rules.

    `shadowed_by` is the earlier rule that intercepts the most matches. Patterns are evaluated per tag, not per line.
    """
    tag_counts = lines.groupBy("tag").agg(F.count("*").alias("lines"))
    first_rule_id = F.min("rule_id").over(Window.partitionBy("tag", "rule_set"))
    rule_matches = join_matching_rules(tag_counts, rules).withColumn(
        "rival", F.nullif(first_rule_id, F.col("rule_id"))
    )
    match_counts = rule_matches.groupBy("rule_id", "rival").agg(
        F.sum("lines").alias("lines")
    )
    usage = match_counts.groupBy("rule_id").agg(
        F.sum("lines").alias("fitting_lines"),
        F.sum(F.when(F.col("rival").isNull(), F.col("lines"))).alias("routed_lines"),
        most_frequent("rival", "lines").alias("shadowed_by"),
    )
    return rules.join(usage, "rule_id", "left").fillna(
        0, ["fitting_lines", "routed_lines"]
    )


def fleet_coverage(
    lines: DataFrame, machines: DataFrame, expected_tags: Sequence[str] = SYSTEM_TAGS
) -> DataFrame:
    """Return the line count and missing `expected_tags` for each machine that is `listed` or has sent logs."""
    missing_tags = (
        F.when(F.count_if(F.col("tag") == tag) == 0, tag) for tag in expected_tags
    )
    # Union in the listed machines as rows with a null tag: this needs one shuffle, whereas an outer join needs two.
    host_rows = lines.select("source_host", "tag", "modified_at").unionByName(
        machines.select("source_host", F.lit(True).alias("listed")),
        allowMissingColumns=True,
    )
    return host_rows.groupBy("source_host").agg(
        (F.count("listed") > 0).alias("listed"),
        F.count_if(F.col("listed").isNull()).alias("line_count"),
        F.max("modified_at").alias("last_modified"),
        F.concat_ws(",", *missing_tags).alias("missing_sources"),
    )


def clock_offsets(lines: DataFrame, machines: DataFrame) -> DataFrame:
    """Estimate how far each machine's clock is ahead of its configured time zone, to detect wrong or missing zones.

    A segment's modification time should match the timestamp of its last record. The difference is rounded to the
    nearest 15 minutes. `offset_minutes` is the most frequent offset across the machine's `segments`, and
    `agreeing_segments` is the number of segments with that offset.
    """
    records = add_zoned_time(syslog_records(lines), machines)
    offset_seconds = F.unix_seconds("time_stamp") - F.unix_seconds("modified_at")
    timestamped = filter_without_pushdown(records, F.col("time_stamp").isNotNull())
    timestamped = timestamped.withColumn(
        "offset", 15 * floor_div(offset_seconds + _QUARTER_HOUR // 2, _QUARTER_HOUR)
    )
    machine_keys = ["source_host", "time_zone"]
    last_record_offset = F.max_by("offset", F.struct("byte_offset", "line_id")).alias(
        "offset"
    )
    segment_offsets = timestamped.groupBy(*machine_keys, "segment_id").agg(
        last_record_offset
    )
    offset_counts = segment_offsets.groupBy(*machine_keys, "offset").count()
    return offset_counts.groupBy(machine_keys).agg(
        most_frequent("offset").alias("offset_minutes"),
        F.sum("count").alias("segments"),
        F.max("count").alias("agreeing_segments"),
    )
