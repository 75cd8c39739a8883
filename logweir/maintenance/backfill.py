"""Backfill log tables from external sources, and republish stored rows.

Backfills append, so a rerun writes duplicate rows unless both runs use the same `write_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logweir.folders import HadoopPath
from logweir.functions.syslog import PRIORITY_PREFIX
from logweir.functions.times import DAILY_SUFFIX, MINUTE, time_slot
from logweir.operators.comparison import find_missing_rows
from logweir.operators.enrichment import (
    Machines,
    enrich,
    enrich_as_of,
    parse_lines_with_timestamps,
)
from logweir.operators.records import drop_unmatched
from logweir.operators.rows import escape_fields, format_rows, restore_messages
from logweir.operators.segments import join_continuation_lines
from logweir.operators.sharding import add_shard_name
from logweir.schemas import LOG_COLUMNS
from logweir.scratch import materialize, temporary_space
from logweir.sinks.control import log_counts
from logweir.sinks.staging import append_files, is_retry
from logweir.sinks.tables import Table
from logweir.sinks.topic import publish_topic
from logweir.sources.archive import read_archive
from logweir.sources.rotated_files import (
    filter_rotated_system_logs,
    filter_system_logs,
    unpack_files,
)
from logweir.sources.topic import Topic


def backfill_rotated_files(
    files: DataFrame,
    machines: Machines,
    table: Table,
    rejects_path: str,
    write_id: str | None = None,
) -> dict[str, int]:
    """Append the rotated system logs in `files` to a sharded table, partitioning rows by event day.

    Missing or corrupt files produce no rows and are recorded, with the reason, as Parquet under `rejects_path`.
    Returns the counts of `lines` read and `unmatched_lines`, or an empty dict if this run only completed
    an earlier one with the same `write_id`.
    """
    observation = Observation()
    with temporary_space(table.spark):
        lines, unreadable = unpack_files(filter_rotated_system_logs(files))
        append_files(unreadable, HadoopPath.of(table.spark, rejects_path), write_id)
        rows = _shard_by_event_day(
            enrich(parse_lines_with_timestamps(lines), machines), keep=["matched"]
        )
        if is_retry(table.append(drop_unmatched(rows, observation), write_id)):
            return {}
    log_counts(f"backfill of {table.name}", observation.get)
    return observation.get


def ingest_log_lines(files: DataFrame, output_path: str, rejects_path: str) -> None:
    """Write the current and rotated system logs in `files` as a `log_lines` table in the new directory `output_path`.

    The table records each line's offset in its file, which segment-level jobs require. Each file is one
    segment. Unreadable files are recorded under `rejects_path`, as in `backfill_rotated_files`.
    """
    columns = (
        "line_id",
        "segment_id",
        "byte_offset",
        "source_host",
        "tag",
        "line",
        "modified_at",
    )
    with temporary_space(files.sparkSession):
        lines, unreadable = unpack_files(filter_system_logs(files))
        with_ids = lines.withColumns(
            {"line_id": F.monotonically_increasing_id(), "segment_id": F.col("file_id")}
        )
        with_ids.select(*columns).write.parquet(output_path)
        append_files(
            unreadable.drop("tag"), HadoopPath.of(files.sparkSession, rejects_path)
        )


def backfill_multiline_records(
    lines: DataFrame,
    machines: DataFrame,
    changes: DataFrame | None,
    table: Table,
    write_id: str | None = None,
) -> None:
    """Append completed segments to a sharded table by event day, preserving data that line-by-line shipping drops.

    Stack traces are merged with their first line, lines with a date or priority prefix are also parsed, and any other
    text becomes a row with no timestamp. Timestamps are parsed in each machine's time zone. If `changes` is given,
    each record is enriched with the machine configuration as of its event time.
    """
    source_columns = ["source_host", "modified_at"]
    merged_lines = join_continuation_lines(lines, keep=source_columns)
    unprefixed = merged_lines.withColumn(
        "line", F.regexp_replace("record_text", PRIORITY_PREFIX, "")
    )
    records = parse_lines_with_timestamps(
        unprefixed, machines, dated_lines=True
    ).select(
        "line_id",
        *source_columns,
        "time_stamp",
        "time",
        F.coalesce("host", "source_host").alias("host"),
        "ident",
        F.coalesce("message", "record_text").alias("message"),
    )
    with temporary_space(table.spark):
        if changes is None:
            enriched = enrich(records, machines)
        else:
            enriched = enrich_as_of(materialize(records), machines, changes)
        table.append(_shard_by_event_day(enriched), write_id)


def load_missing_rows(
    deliveries: DataFrame, table: Table, suffix: str = DAILY_SUFFIX, escape: bool = True
) -> None:
    """Append only the rows of recorded `deliveries` that are missing from their shards, e.g. after a lost checkpoint.

    The table must have been loaded by the deliveries' `received_at`, with the same `suffix` and `escape`, and its
    loader must be stopped. Stored rows have no id, so duplicates are matched by count. Reruns are idempotent.
    Exclude deliveries for shards that have since been corrected or expired, or their old rows will be reinserted.
    """
    sharded = add_shard_name(deliveries, suffix=suffix)
    if not sharded.filter(F.col("received_at").isNull()).isEmpty():
        raise ValueError(
            "some deliveries have no received_at, so their shard is unknown"
        )
    shards = table.partitions_of(sharded)
    table.recover(shards)
    expected = format_rows(sharded, escape, keep=["shard"]).drop("status")
    # An outage drops a contiguous time range, so most minutes match and need no row-level comparison.
    minute_key = F.struct("shard", time_slot("time_stamp", MINUTE))
    table.append(find_missing_rows(expected, table.read(shards), minute_key))


def replay_archive(
    archive_path: str, table: Table, write_id: str | None = None
) -> None:
    """Append one log row or error row for each line of a text archive to an unpartitioned table."""
    table.append(
        format_rows(read_archive(table.spark, archive_path).toDF("payload")), write_id
    )


def republish_log_rows(log_rows: DataFrame, topic: Topic) -> None:
    """Republish stored log rows as messages for another loader to consume."""
    publish_topic(restore_messages(log_rows), topic)


def _shard_by_event_day(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert enriched records to log rows sharded by event day, falling back to the file's modification day.

    Rows are rebalanced by shard, or every task would write a file for every day. Adaptive execution splits large days.
    """
    shard = F.date_format(F.coalesce("time_stamp", "modified_at"), DAILY_SUFFIX)
    rows = escape_fields(records.withColumnRenamed("time", "time_original")).withColumn(
        "shard", shard
    )
    return rows.select("shard", *LOG_COLUMNS, *keep).hint("rebalance", "shard")
