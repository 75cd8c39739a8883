"""Enrich records with the values configured for the machine that logged them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.syslog import valid_timezone_or_null
from logweir.operators.joins import Lookup, lookup_join, estimate_row_bytes
from logweir.operators.ordered import add_running_aggregate, time_block
from logweir.operators.records import (
    parse_unmatched_dated_lines,
    add_parsed_time,
    parse_syslog,
)
from logweir.schemas import MACHINE_FIELDS

# Maximum number of changes per machine to collect into a single lookup row.
MAX_CHANGES_PER_ARRAY = 32


@dataclass(frozen=True)
class ValidatedMachines:
    """A machine lookup that has passed `validate_machines`, with its measured size in bytes."""

    table: DataFrame
    size: int


# A lookup table keyed by `source_host` (optionally pre-validated), or constant values for a single machine.
Machines = DataFrame | ValidatedMachines | Mapping[str, str | None]


def validate_machines(machines: DataFrame) -> ValidatedMachines:
    """Validate and measure a lookup once for reuse across `enrich` calls. It must not change between calls.

    Only the fields that `enrich` sets are kept, so time zone lookups still need the original table.
    """
    table = machines.select("source_host", *MACHINE_FIELDS)
    return ValidatedMachines(
        table,
        _validate_and_measure_lookup(
            _build_keyed_lookup(table, F.struct(*MACHINE_FIELDS))
        ),
    )


def join_machines(
    df: DataFrame, machines: DataFrame | ValidatedMachines, key: Column, values: Column
) -> DataFrame:
    """Left join `machines` on `key` = `source_host`, adding `values` as `machine` (null if there is no match).

    Duplicate machines in the lookup are rejected eagerly, since they would fan out the join.
    """
    is_validated = isinstance(machines, ValidatedMachines)
    lookup = _build_keyed_lookup(machines.table if is_validated else machines, values)
    size = machines.size if is_validated else _validate_and_measure_lookup(lookup)
    return Lookup(lookup, size).join(df.withColumn("_key", key), ["_key"]).drop("_key")


def enrich(records: DataFrame, machines: Machines) -> DataFrame:
    """Set each record's `host`, `environment` and `role` without dropping or duplicating records.

    The configured host, if any, overrides the one parsed from the line. Machines missing from the lookup
    get a null environment and role.
    """
    if isinstance(machines, DataFrame | ValidatedMachines):
        return _apply_machine_fields(
            join_machines(
                records, machines, _machine_join_key(records), F.struct(*MACHINE_FIELDS)
            )
        )
    if unknown := machines.keys() - set(MACHINE_FIELDS):
        raise ValueError(
            f"unknown machine values {sorted(unknown)}; expected some of {MACHINE_FIELDS}"
        )
    constants = (
        F.lit(machines.get(name)).cast("string").alias(name) for name in MACHINE_FIELDS
    )
    return _apply_machine_fields(records.withColumn("machine", F.struct(*constants)))


def add_zoned_time(
    records: DataFrame, machines: DataFrame, year: int | None = None
) -> DataFrame:
    """Apply `add_parsed_time` in each machine's time zone, and add that zone as `time_zone`.

    Machines without a zone default to UTC. A zone that is not an exact IANA name yields null timestamps.
    """
    zone = F.struct(
        F.col("time_zone").alias("name"),
        valid_timezone_or_null(machines.sparkSession, "time_zone").alias("id"),
    )
    with_zone = join_machines(records, machines, _machine_join_key(records), zone)
    has_zone = F.col("machine.name").isNotNull()
    with_zone = with_zone.withColumn(
        "time_zone", F.coalesce("machine.name", F.lit("UTC"))
    )
    return add_parsed_time(
        with_zone,
        zone=F.when(has_zone, F.col("machine.id")).otherwise("UTC"),
        year=year,
    ).drop("machine")


def parse_lines_with_timestamps(
    lines: DataFrame,
    machines: DataFrame | None = None,
    year: int | None = None,
    dated_lines: bool = False,
) -> DataFrame:
    """Apply `parse_syslog`, then `add_zoned_time` if `machines` is given, or `add_parsed_time` otherwise.

    With `dated_lines`, lines that start with a full date also count as `matched`.
    """
    parsed = parse_syslog(lines)
    timestamped = (
        add_parsed_time(parsed, year=year)
        if machines is None
        else add_zoned_time(parsed, machines, year)
    )
    if not dated_lines:
        return timestamped
    return parse_unmatched_dated_lines(
        timestamped,
        (
            None
            if machines is None
            else valid_timezone_or_null(lines.sparkSession, "time_zone")
        ),
    )


def enrich_as_of(
    records: DataFrame,
    machines: DataFrame,
    changes: DataFrame,
    max_changes_per_array: int = MAX_CHANGES_PER_ARRAY,
) -> DataFrame:
    """Like `enrich`, but use the values as of each record's `time_stamp`, falling back to `modified_at`.

    The machine's latest change at or before that time applies, with ties broken by the highest id, which is added
    as `change_id`. `machines` applies before the first change. While retired, a machine is treated as missing
    from the lookup.

    Most machines change rarely, so their records search a short array in a lookup. Only the records of
    machines with more than `max_changes_per_array` changes are shuffled to be merged with their changes.
    """
    values = F.when(~F.col("retired"), F.struct(*MACHINE_FIELDS)).alias("machine")
    deduped_changes = changes.groupBy(
        "source_host", F.col("changed_at").alias("_moment")
    ).agg(F.max(F.struct("changed_at", "change_id", values)).alias("_edit"))
    timestamped = records.withColumn("_moment", F.coalesce("time_stamp", "modified_at"))
    high_churn_hosts = Lookup.store(
        deduped_changes.groupBy("source_host")
        .count()
        .filter(F.col("count") > max_changes_per_array)
        .drop("count")
    )
    if high_churn_hosts.size:
        low_churn_inputs, high_churn_inputs = (
            [
                high_churn_hosts.join(df, ["source_host"], how)
                for df in (timestamped, deduped_changes)
            ]
            for how in ("anti", "semi")
        )
        with_change = _asof_join_by_array(*low_churn_inputs).unionByName(
            _asof_join_by_sort_merge(*high_churn_inputs)
        )
    else:
        with_change = _asof_join_by_array(timestamped, deduped_changes)
    with_machine = join_machines(
        with_change, machines, F.col("source_host"), F.struct(*MACHINE_FIELDS)
    )
    machine = F.when(F.col("_change").isNull(), F.col("machine")).otherwise(
        F.col("_change.machine")
    )
    resolved = with_machine.withColumns(
        {"change_id": F.col("_change.change_id"), "machine": machine}
    )
    return _apply_machine_fields(resolved).drop("_change", "_moment")


def _asof_join_by_array(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `_change`, the latest `_edit` at or before each record's `_moment`. Assumes few changes per machine."""
    change_arrays = changes.groupBy("source_host").agg(
        F.sort_array(F.collect_list("_edit"), asc=False).alias("_edits")
    )
    event_time = F.col("_moment")
    latest = F.get("_edits", 0)
    earlier = F.get(
        F.filter("_edits", lambda candidate: candidate["changed_at"] <= event_time), 0
    )
    # Most records are newer than the latest change, so they skip the array scan.
    change = F.when(latest["changed_at"] <= event_time, latest).otherwise(earlier)
    return (
        lookup_join(records, change_arrays, ["source_host"])
        .withColumn("_change", change)
        .drop("_edits")
    )


def _asof_join_by_sort_merge(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Like `_asof_join_by_array`, but for any number of changes per machine.

    Changes are forward-filled over the records' distinct timestamps, then equi-joined back to the records.
    The join is salted by ranges of `line_id`, in case the records are skewed towards one timestamp.
    """
    salted = records.withColumn(
        "_run", F.pmod(F.shiftright("line_id", 14), F.lit(1024))
    )
    keys = ["source_host", "_moment", "_run"]
    timeline = changes.unionByName(
        salted.select(keys).distinct(), allowMissingColumns=True
    )
    filled = add_running_aggregate(
        timeline,
        ["source_host"],
        F.col("_moment"),
        time_block("_moment"),
        "_edit",
        F.max,
        "_change",
    )
    effective_changes = filled.filter(
        F.col("_edit").isNull() & F.col("_change").isNotNull()
    ).drop("_edit")
    return salted.join(effective_changes, keys, "left").drop("_run")


def _build_keyed_lookup(machines: DataFrame, values: Column) -> DataFrame:
    return machines.select(F.col("source_host").alias("_key"), values.alias("machine"))


def _validate_and_measure_lookup(lookup: DataFrame) -> int:
    """Return the size in bytes of a `_build_keyed_lookup` result, raising on duplicate keys. Triggers a job."""
    per_machine = lookup.groupBy("_key").agg(
        F.count("*").alias("rows"), F.sum(estimate_row_bytes(lookup)).alias("size")
    )
    duplicate_key, size = per_machine.agg(
        F.min(F.when(F.col("rows") > 1, F.col("_key"))), F.sum("size")
    ).collect()[0]
    if duplicate_key is not None:
        raise ValueError(
            f"the machine lookup lists source_host {duplicate_key!r} more than once"
        )
    return size or 0


def _machine_join_key(records: DataFrame) -> Column:
    """Return `source_host` (the machine the file came from), falling back to the `host` parsed from the line."""
    return (
        F.coalesce("source_host", "host")
        if "source_host" in records.columns
        else F.col("host")
    )


def _apply_machine_fields(records: DataFrame) -> DataFrame:
    values = {name: F.col(f"machine.{name}") for name in MACHINE_FIELDS}
    return records.withColumns(
        {**values, "host": F.coalesce(values["host"], "host")}
    ).drop("machine")
