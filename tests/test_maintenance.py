"""Tests that maintenance jobs change only the intended data and are safe to rerun. All rows are synthetic."""

from __future__ import annotations

import gzip
import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweir import Table
from logweir.maintenance import backfill, corrections, machines, shards
from logweir.plans import maintenance
from logweir.schemas import INPUT_TABLE_SCHEMAS, LOG_COLUMNS, LOG_ROW_SCHEMA
from logweir.session import default_settings
from logweir.sources import rotated_files
from logweir.sources.tables import read_table
from tests import by_hand
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import crash_after

ROTATED_LOG_PATTERN = re.compile(
    r"/var/log/(auth\.log|fail2ban\.log|kern\.log|syslog)\.[0-9]+(\.gz)?"
)


def list_table_files(table):
    return table.files_of(table.partitions())


def count_files_by_shard(table):
    return {
        shard: file_count
        for shard, file_count, _ in collect_rows(shards.get_shard_file_stats(table))
    }


def test_backfill_loads_all_lines_from_readable_rotated_files(spark, data_dir):
    lookup = {
        name: values[:3]
        for name, *values in collect_rows(read_table(spark, data_dir, "machines"))
    }
    expected = [
        (f"{row[0] or modified_at:%Y%m%d}", *row)
        for _, machine, path, modified_at, content in collect_rows(
            read_table(spark, data_dir, "log_files")
        )
        if ROTATED_LOG_PATTERN.fullmatch(path)
        for row in by_hand.build_expected_log_rows(
            by_hand.decode_file_lines(path, content) or [], machine, modified_at, lookup
        )
    ]
    assert_rows_equal(maintenance.backfill_rotated_files(spark, data_dir), expected)


def test_backfill_rejects_unreadable_files_and_counts_unmatched_lines(
    spark, space, awkward_dir
):
    files = read_table(spark, awkward_dir, "log_files")
    table = space.shards().partitioned_table()
    counts = backfill.backfill_rotated_files(files, {}, table, space.path("rejects"))
    lines_by_file = {
        row[0]: by_hand.decode_file_lines(row[2], row[4])
        for row in collect_rows(files)
        if ROTATED_LOG_PATTERN.fullmatch(row[2])
    }
    rejects = spark.read.parquet(space.path("rejects"))
    assert_rows_equal(
        rejects.select("file_id"),
        ((file_id,) for file_id, lines in lines_by_file.items() if lines is None),
    )
    assert counts["lines"] == sum(len(lines or []) for lines in lines_by_file.values())
    assert counts["lines"] - counts["unmatched_lines"] == table.read().count() > 0


def test_backfill_is_idempotent_and_writes_one_file_per_shard(
    spark, space, awkward_dir
):
    files = read_table(spark, awkward_dir, "log_files").repartition(4)
    table = space.shards().partitioned_table()
    counts = []
    for _ in range(2):
        backfill.backfill_rotated_files(
            files, {}, table, space.path("rejects"), "december"
        )
        counts.append(
            (table.read().count(), spark.read.parquet(space.path("rejects")).count())
        )
    assert counts[0] == counts[1] and all(counts[0])
    assert set(count_files_by_shard(table).values()) == {1}


def test_backfill_reads_each_file_once_and_discards_truncated_gzip(spark, space):
    text = "".join(
        f"Jan  1 00:00:00 a app: {number}\n" for number in range(20_000)
    ).encode()
    contents = [gzip.compress(text), gzip.compress(text)[:-9]]
    read_count = spark.sparkContext.accumulator(0)
    file_rows = [
        (7, "a", "/var/log/syslog.2.gz", datetime(2024, 1, 1), content)
        for content in contents
    ]
    counting_rdd = spark.sparkContext.parallelize(file_rows, 1).map(
        lambda row: read_count.add(1) or row
    )
    files = spark.createDataFrame(counting_rdd, INPUT_TABLE_SCHEMAS["log_files"])
    table = space.shards().partitioned_table()
    assert (
        backfill.backfill_rotated_files(files, {}, table, space.path("rejects"))[
            "lines"
        ]
        == 20_000
    )
    assert read_count.value == 2


def test_migration_skips_unrelated_tables_and_does_not_duplicate_rows(spark, space):
    def append_messages(table_name, *messages):
        df = spark.createDataFrame(
            [(*[None] * 6, message) for message in messages], LOG_ROW_SCHEMA
        )
        space.table(table_name).append(df)

    for unrelated_table in (
        "daily_eu_20240101",
        "daily_2_20240101",
        "daily_20240230",
        "daily_2024010112",
        "daily_old",
    ):
        append_messages(unrelated_table, "foreign")
    append_messages("daily_20240101", "twice", "twice")
    source = space.shards("tables")
    table = space.shards().partitioned_table()
    assert shards.migrate_daily_tables(source, table) == ["20240101"]
    append_messages("daily_20240101", "late")
    append_messages("daily_20240102", "next day")
    shards.migrate_daily_tables(source, table)
    expected = [
        ("20240101", "twice"),
        ("20240101", "twice"),
        ("20240101", "late"),
        ("20240102", "next day"),
    ]
    for stored in (table.read(), source.between()):
        assert_rows_equal(stored.select("shard", "message"), expected)


def test_backfill_reports_counts_when_all_lines_are_unmatched(
    spark, space, awkward_dir, no_broadcasts
):
    unparseable_file = (
        1,
        "a",
        "/var/log/syslog.1",
        datetime(2024, 1, 1),
        b"not syslog\n",
    )
    files = spark.createDataFrame([unparseable_file], INPUT_TABLE_SCHEMAS["log_files"])
    lookup = read_table(spark, awkward_dir, "machines")
    counts = backfill.backfill_rotated_files(
        files, lookup, space.shards().partitioned_table(), space.path("rejects")
    )
    assert counts == {"lines": 1, "unmatched_lines": 1}


def test_multi_chunk_file_is_read_completely(spark):
    lines = [f"{number} é" * (number % 50) for number in range(30_000)] + [
        "x" * 3 * rotated_files.CHUNK_BYTES,
        "end",
    ]
    row = (
        1,
        "a",
        "/var/log/syslog.2.gz",
        datetime(2024, 1, 1),
        gzip.compress("\n".join(lines).encode()),
    )
    lines_df = rotated_files.unpack_files(
        spark.createDataFrame([row], INPUT_TABLE_SCHEMAS["log_files"])
    ).lines
    assert [line for (line,) in collect_rows(lines_df.select("line"))] == lines


def test_large_file_is_split_across_partitions(spark):
    rng = random.Random(9)
    lines = [rng.randbytes(100).hex() for _ in range(40_000)]
    row = (1, "a", "/var/log/syslog.1", datetime(2024, 1, 1), "\n".join(lines).encode())
    with default_settings(spark, {"parquet.block.size": str(1 << 20)}):
        lines_df = rotated_files.unpack_files(
            spark.createDataFrame([row], INPUT_TABLE_SCHEMAS["log_files"])
        ).lines
    assert_rows_equal(lines_df.select("line"), ((line,) for line in lines))
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1


def test_repair_is_idempotent(space, awkward_dir):
    table = space.stored_history(awkward_dir)
    files = {shard: table.files_of([shard]) for shard in table.partitions()}
    repaired = corrections.repair_error_rows(table)
    assert (
        repaired
        == [shard for shard in files if table.files_of([shard]) != files[shard]]
        != list(files)
    )
    assert corrections.repair_error_rows(table) == []


def test_corrections_can_skip_open_shards(spark, space, awkward_dir):
    table = space.stored_history(awkward_dir)
    open_shards = table.partitions()[-3:]
    files = table.files_of(open_shards)
    assert corrections.repair_error_rows(table, before=open_shards[0])
    assert corrections.backfill_enrichment(
        table, read_table(spark, awkward_dir, "machines"), before=open_shards[0]
    )
    assert table.files_of(open_shards) == files


def test_resharding_overwrites_previous_output(spark, space, sample_dir, awkward_dir):
    target = space.table("by_event_day", shards.RESHARDED_ROW_SCHEMA, "event_shard")
    for data_dir in (sample_dir, awkward_dir, awkward_dir):
        shards.reshard_by_event_day(read_table(spark, data_dir, "log_history"), target)
    stored = target.read().select("event_shard", "shard", *LOG_COLUMNS)
    assert_matches_sql(stored, maintenance.RESHARDED_HISTORY_SQL, awkward_dir)


def test_expiry_recovers_from_crash_and_archives_backfilled_rows(space, awkward_dir):
    table = space.stored_history(awkward_dir)
    cold_table = space.table("cold", partition_by="shard")
    expired_shards = table.partitions()[:3]
    retained_shards = table.partitions()[3:]
    expired_rows = collect_rows(table.read(expired_shards))
    retained_files = table.files_of(retained_shards)
    with crash_after(Table, "_alter"):
        shards.expire_shards(table, cold_table)
    assert table.partitions() == expired_shards + retained_shards
    assert shards.expire_shards(table, cold_table) == [
        "20231207",
        "20231208",
        "20231218",
    ]
    assert shards.expire_shards(table, cold_table) == []

    late_row = (None, None, "a", None, None, None, "backfilled", "20231207")
    table.append(space.spark.createDataFrame([late_row], table.schema))
    with crash_after(Table, "append"):
        shards.expire_shards(table, cold_table)
    shards.expire_shards(table, cold_table)
    assert_rows_equal(cold_table.read(), expired_rows + [late_row])
    assert list_table_files(table) == retained_files


def test_compaction_preserves_rows_when_interrupted(spark, space, awkward_dir):
    table = space.stored_history(awkward_dir)
    table.append(read_table(spark, awkward_dir, "log_history"))
    rows = collect_rows(table.read())
    with crash_after(Table, "_alter", 3):
        shards.compact_shards(table)
    assert_rows_equal(table.read(), rows)

    *closed_shards, current_shard = table.partitions()
    assert shards.compact_shards(table, before=current_shard) == closed_shards[3:]
    assert count_files_by_shard(table) == {
        **dict.fromkeys(closed_shards, 1),
        current_shard: 4,
    }
    assert_rows_equal(table.read(), rows)
    unused_folders = set(map(Path, table.unused_folders()))
    assert {folder.name for folder in unused_folders} == {
        f"shard={shard}" for shard in closed_shards
    }
    assert unused_folders.isdisjoint(
        Path(file).parent for file in list_table_files(table)
    )


def test_compaction_splits_large_shard_into_multiple_files(spark, space):
    table = space.table("noise", "message STRING", "shard")
    messages = spark.range(0, 60_000, 1, 24).select(
        F.md5(F.col("id").cast("string")).alias("message")
    )
    table.append(messages.withColumn("shard", F.lit("20240101")))
    shards.compact_shards(
        table, target_bytes=shards.get_shard_file_stats(table).first().bytes // 2 + 1
    )
    assert count_files_by_shard(table) == {"20240101": 2}


def test_compaction_can_sort_each_file(space, awkward_dir):
    table = space.stored_history(awkward_dir)
    rows = collect_rows(table.read())
    assert shards.compact_shards(table, sort_by=["ident"]) == table.partitions()
    assert_rows_equal(table.read(), rows)
    for file in list_table_files(table):
        idents = pq.ParquetFile(file).read(["ident"])["ident"].drop_null().to_pylist()
        assert idents == sorted(idents)


def test_merging_machine_changes_is_order_independent_and_idempotent(
    spark, space, awkward_dir
):
    table = machines.ensure_machine_table(spark, space.table_name("machines"))
    changes = read_table(spark, awkward_dir, "machine_changes")
    is_recent = F.col("changed_at") > datetime(2024, 1, 1)
    machines.merge_machine_changes(table, changes.filter(is_recent))
    machines.seed_machines(table, read_table(spark, awkward_dir, "machines"))
    for _ in range(2):
        machines.merge_machine_changes(table, changes.filter(~is_recent))
    assert_matches_sql(
        machines.read_current_machines(table),
        maintenance.CURRENT_MACHINES_SQL,
        awkward_dir,
    )
