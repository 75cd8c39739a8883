"""Shard maintenance for log tables: resharding, retention and compaction."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import DAILY_SUFFIX, MINUTE, shard_date, time_slot
from logweir.operators.comparison import find_mismatched_partitions, find_missing_rows
from logweir.schemas import LOG_ROW_SCHEMA
from logweir.session import default_settings
from logweir.sinks.log_tables import Shards
from logweir.sinks.tables import ConcurrentWriteError, Table

RESHARDED_ROW_SCHEMA = f"shard STRING, {LOG_ROW_SCHEMA}"
TARGET_FILE_BYTES = 128 << 20
SHARDS_PER_COMPACTION = 32

_TABLES_PER_JOB = 64


def reshard_by_event_day(
    rows: DataFrame, target: Table, max_days_late: int = 7, max_days_early: int = 1
) -> None:
    """Overwrite `target`, which is partitioned by `event_shard`, with `rows` resharded by event day.

    Rows whose timestamp is null, or further from their shard's date than the given limits, keep their ingestion
    day. Most rows do not change day and are copied without a shuffle; only moved rows are rebalanced.
    """
    lateness = F.datediff(shard_date("shard"), F.to_date("time_stamp"))
    should_move = (
        lateness.between(-max_days_early, max_days_late) & (lateness != 0)
    ).eqNullSafe(True)
    unmoved_rows = rows.filter(~should_move).withColumn(
        "event_shard", F.substring("shard", 1, len(DAILY_SUFFIX))
    )
    moved_rows = rows.filter(should_move).withColumn(
        "event_shard", F.date_format("time_stamp", DAILY_SUFFIX)
    )
    target.replace(
        unmoved_rows.unionByName(moved_rows.hint("rebalance", "event_shard")),
        target.partitions(),
    )


def expire_shards(table: Table, cold_table: Table, keep_days: int = 14) -> list[str]:
    """Move shards older than the table's latest `keep_days` calendar days to `cold_table`, and return their names.

    A shard is removed only after its copy is complete. Rows written to a shard after it has expired, e.g.
    by a backfill, are appended to its cold copy.
    """
    if keep_days < 1:
        raise ValueError("at least one day must be kept")
    shard_days = {
        shard: datetime.strptime(shard[: len(DAILY_SUFFIX)], "%Y%m%d")
        for shard in table.partitions()
    }
    latest_day = max(shard_days.values(), default=None)
    expired = [
        shard
        for shard, day in shard_days.items()
        if (latest_day - day).days >= keep_days
    ]
    if not expired:
        return []
    files_before_copy = table.files_of(expired)
    if new_cold_shards := sorted(set(expired) - set(cold_table.partitions())):
        cold_table.replace(table.read(new_cold_shards))
    for shard in table.partitions_of(
        find_mismatched_partitions(
            table.read(expired), cold_table.read(expired), "shard"
        )
    ):
        if shard in new_cold_shards:
            raise OSError(f"the cold copy of shard {shard} differs from the original")
        write_id = hashlib.sha256(
            "\n".join(sorted(table.files_of([shard]))).encode()
        ).hexdigest()
        cold_table.append(table.read([shard]), write_id)
    if table.files_of(expired) != files_before_copy:
        raise ConcurrentWriteError(
            f"{table.name} was written to while its shards were being copied"
        )
    table.release(expired)
    return expired


def migrate_daily_tables(source: Shards, table: Table) -> list[str]:
    """Copy the per-shard tables of `source` into the sharded `table`, and return the shard names.

    The source tables are not modified. Shards already in `table` receive only their missing rows, so a rerun
    creates no duplicates and picks up anything the old loader has written since.
    """
    shards = source.table_shards()
    for start in range(0, len(shards), _TABLES_PER_JOB):
        batch = shards[start : start + _TABLES_PER_JOB]
        table.recover(batch)
        rows = source.between(batch[0], batch[-1])
        existing_shards = sorted(set(batch) & set(table.partitions()))
        in_existing_shard = F.col("shard").isin(existing_shards)
        if len(existing_shards) < len(batch):
            table.replace(rows.filter(~in_existing_shard))
        if existing_shards:
            minute_key = F.struct("shard", time_slot("time_stamp", MINUTE))
            table.append(
                find_missing_rows(
                    rows.filter(in_existing_shard),
                    table.read(existing_shards),
                    minute_key,
                )
            )
    return shards


def get_shard_file_stats(table: Table) -> DataFrame:
    """Return `shard, files, bytes` for each shard, or each partition of any other table. No data columns are read."""
    shard = F.col(table.partition_by).alias("shard")
    files = (
        table.read()
        .select(shard, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy("shard").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_shards(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    before: str | None = None,
    sort_by: Sequence[str] = (),
) -> list[str]:
    """Compact each shard's small files into files of about `target_bytes`, and return the rewritten shards.

    Files are coalesced without a shuffle, using one task per output file. While a loader is running, pass
    its current shard as `before` to compact only closed shards. `sort_by` sorts the rows within each
    new file, which lets filters on those columns skip most of its pages.
    """
    target_file_counts = {}
    for shard, n_files, total_bytes in sorted(get_shard_file_stats(table).collect()):
        n_target_files = math.ceil(total_bytes / target_bytes)
        if n_files > n_target_files and (before is None or shard < before):
            target_file_counts[shard] = n_target_files
    shards = list(target_file_counts)
    for start in range(0, len(shards), SHARDS_PER_COMPACTION):
        batch = shards[start : start + SHARDS_PER_COMPACTION]
        merged = reduce(
            DataFrame.union,
            (
                table.read([shard]).coalesce(target_file_counts[shard])
                for shard in batch
            ),
        )
        # Without this setting, Spark would combine all shards that need one output file into a single task.
        with default_settings(
            table.spark, {"spark.sql.unionOutputPartitioning": "false"}
        ):
            table.replace(
                merged.sortWithinPartitions(table.partition_by, *sort_by), batch
            )
    return shards
