"""Maintain the machine lookup table and upsert configuration changes into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.ordered import time_block, add_lag_lead
from logweir.operators.sharding import hash_bucket
from logweir.schemas import INPUT_TABLE_SCHEMAS, MACHINE_FIELDS
from logweir.sinks.tables import Table, ensure_table

_MACHINE_VALUE_COLUMNS = (*MACHINE_FIELDS, "time_zone")


def ensure_machine_table(spark: SparkSession, name: str) -> Table:
    """Open or create the lookup table of each machine's latest change. Read it with `read_current_machines`."""
    return ensure_table(
        spark, name, INPUT_TABLE_SCHEMAS["machine_changes"], partition_by="bucket"
    )


def seed_machines(table: Table, machines: DataFrame) -> None:
    """Seed the table with an initial list of machines. Any change overrides a seeded row."""
    null_change_columns = {
        "change_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp"),
    }
    merge_machine_changes(
        table, machines.withColumns({**null_change_columns, "retired": F.lit(False)})
    )


def merge_machine_changes(table: Table, changes: DataFrame) -> None:
    """Upsert and retire machines, keeping the latest change and breaking ties by highest `change_id`.

    Retirements are kept as tombstones, so a late-arriving older change cannot reactivate a machine. Merges are
    idempotent and order-independent.
    """
    bucketed = changes.withColumn("bucket", hash_bucket("source_host"))
    if affected_buckets := table.partitions_of(bucketed):
        latest_change = F.max(
            F.struct("changed_at", "change_id", "retired", *_MACHINE_VALUE_COLUMNS)
        ).alias("deciding")
        merged = (
            table.read(affected_buckets)
            .unionByName(bucketed)
            .groupBy("bucket", "source_host")
            .agg(latest_change)
        )
        table.replace(
            merged.select("bucket", "source_host", "deciding.*").hint(
                "rebalance", "bucket"
            ),
            affected_buckets,
        )


def read_current_machines(table: Table) -> DataFrame:
    """Return the active machines. `changed_at` is null for those that were never updated."""
    return (
        table.read()
        .filter(~F.col("retired"))
        .select("source_host", *_MACHINE_VALUE_COLUMNS, "changed_at")
    )


def build_machine_history(machines: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per machine and configuration period `[valid_from, valid_until)`.

    `valid_from` is null for the initial version, and `valid_until` for the current one. Retired periods have no row.
    """
    versions = changes.unionByName(
        machines.withColumn("retired", F.lit(False)), allowMissingColumns=True
    )
    deduplicated = versions.groupBy(
        "source_host", F.col("changed_at").alias("valid_from")
    ).agg(
        F.max(F.struct("change_id", "retired", *_MACHINE_VALUE_COLUMNS)).alias(
            "deciding"
        )
    )
    with_next = add_lag_lead(
        deduplicated,
        ["source_host"],
        ["valid_from"],
        [time_block("valid_from")],
        F.struct("valid_from"),
        {"next": 1},
    )
    periods = with_next.select(
        "source_host",
        "valid_from",
        F.col("next.valid_from").alias("valid_until"),
        "deciding.*",
    )
    return periods.filter(~F.col("retired")).drop("retired")
