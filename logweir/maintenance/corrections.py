"""Correct rows in a sharded log table. Only shards that contain affected rows are rewritten.

While a loader is running, pass its current shard as `before` to correct only closed shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.escaping import escape
from logweir.functions.json_values import NUMBER_MARK, STRING_MARK
from logweir.operators.enrichment import join_machines
from logweir.operators.filters import filter_without_pushdown
from logweir.operators.rows import (
    decode_json,
    escape_fields,
    is_error_row,
    add_log_columns,
)
from logweir.schemas import LOG_COLUMNS, MACHINE_FIELDS, TEXT_KEYS
from logweir.sinks.tables import Table

# Matches a type-marked value that is a string, a boolean or an integer of up to 18 digits.
_REPAIRABLE_VALUE_PATTERN = (
    rf"\A(?:{STRING_MARK}|(?:true|false|{NUMBER_MARK}-?[0-9]{{1,18}})\z)"
)


def repair_error_rows(table: Table, before: str | None = None) -> list[str]:
    """Replace error rows with log rows where the only error is an integer or a boolean in a text field.

    Returns the shards that were rewritten.
    """
    candidates = _attempt_repair(
        _read_shards_before(table, before).filter(is_error_row())
    )
    shards = table.partitions_of(
        filter_without_pushdown(candidates, F.col("is_repaired"))
    )
    if shards:
        rows = table.read(shards)
        repaired = _attempt_repair(rows.filter(is_error_row())).drop("is_repaired")
        table.replace(
            rows.filter(~is_error_row()).unionByName(
                repaired.hint("rebalance", "shard")
            ),
            shards,
        )
    return shards


def backfill_enrichment(
    table: Table, machines: DataFrame, before: str | None = None
) -> list[str]:
    """Enrich rows that were logged before their machine was configured.

    These rows still have the source hostname as host, and a null environment and role. Returns the shards
    that were rewritten.
    """
    is_unenriched = (
        F.col("environment").isNull() & F.col("role").isNull() & ~is_error_row()
    )
    values = F.struct(*(escape(F.col(name)).alias(name) for name in MACHINE_FIELDS))
    candidates = join_machines(
        _read_shards_before(table, before).filter(is_unenriched),
        machines,
        F.col("host"),
        values,
    )
    shards = table.partitions_of(candidates.filter(F.col("machine").isNotNull()))
    if shards:
        rows = table.read(shards)
        joined = join_machines(
            rows.filter(is_unenriched), machines, F.col("host"), values
        )
        updated = joined.withColumns(
            {name: F.coalesce(f"machine.{name}", name) for name in MACHINE_FIELDS}
        )
        table.replace(
            rows.filter(~is_unenriched).unionByName(
                updated.drop("machine").hint("rebalance", "shard")
            ),
            shards,
        )
    return shards


def _read_shards_before(table: Table, shard: str | None) -> DataFrame:
    return (
        table.read() if shard is None else table.read().filter(F.col("shard") < shard)
    )


def _attempt_repair(error_rows: DataFrame) -> DataFrame:
    """Convert error rows to log rows where possible, flagging them with `is_repaired`. Other rows are unchanged."""
    payloads = error_rows.select(
        "shard", F.struct(*LOG_COLUMNS).alias("old"), F.col("message").alias("payload")
    )
    rows = escape_fields(add_log_columns(decode_json(payloads)))
    is_repaired = F.col("doc").isNotNull()
    for key in TEXT_KEYS:
        is_repaired &= F.coalesce(
            F.col("marked")[key].rlike(_REPAIRABLE_VALUE_PATTERN), F.lit(True)
        )
    flagged = rows.withColumn("is_repaired", is_repaired)
    row = F.when(F.col("is_repaired"), F.struct(*LOG_COLUMNS)).otherwise(F.col("old"))
    return flagged.withColumn("row", row).select("shard", "is_repaired", "row.*")
