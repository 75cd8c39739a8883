"""CLI command handlers, each wrapping one library job. Their docstrings are used as the help text."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import plans
from logweir.analysis.volume import search_logs
from logweir.cli.reports import REPORTS
from logweir.maintenance import backfill, corrections, machines, shards
from logweir.operators.enrichment import Machines
from logweir.schemas import INPUT_TABLE_SCHEMAS, MACHINE_FIELDS
from logweir.sinks.control import supervise
from logweir.sinks.log_tables import Shards
from logweir.sinks.tables import Table, ensure_table
from logweir.sources.log_files import read_file_copies, system_sources
from logweir.sources.tables import table_path
from logweir.sources.topic import RecordFields, Topic, read_deliveries, read_topic
from logweir.streaming import alerts, attacks, loader, monitors, shipper

MONITORS = {
    "hourly-volume": monitors.track_hourly_volume,
    "bad-payloads": monitors.watch_bad_payloads,
    "hosts": monitors.track_hosts,
    "attack-sessions": attacks.track_attack_sessions,
    "ban-evidence": attacks.track_ban_evidence,
    "error-alerts": alerts.raise_throttled_alerts,
    "distinct-messages": loader.load_without_redeliveries,
}


def ship(spark: SparkSession, args: Namespace) -> None:
    """Parse and enrich log files, and publish them to the topic."""
    lines_df = _read_line_stream(spark, args)
    machine_lookup = _load_machines(spark, args)
    options = {
        name: getattr(args, name)
        for name in ("year", "local_clocks", "dated_lines", "interval")
    }
    supervise(
        shipper.ship_logs(
            spark,
            lines_df,
            machine_lookup,
            _build_topic(args),
            args.checkpoint,
            **options,
        )
    )


def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Copy log lines to one directory per route."""
    rules_df = _read_input_table(spark, "route_rules", args.rules).filter(
        F.col("rule_set") == args.rule_set
    )
    if rules_df.isEmpty():
        raise ValueError(f"there is no rule set {args.rule_set!r}")
    supervise(
        shipper.fan_out(
            _read_line_stream(spark, args),
            rules_df,
            args.output,
            args.checkpoint,
            args.interval,
        )
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the topic into time-based shards or a single table."""
    option_names = (
        "catalog",
        "database",
        "prefix",
        "suffix",
        "split",
        "layout",
        "regroup",
        "escape",
        "interval",
    )
    options = {name: getattr(args, name) for name in option_names}
    supervise(
        loader.load_logs(
            spark,
            _build_topic(args),
            args.checkpoint,
            clock=_get_clock_column(args),
            **options,
        )
    )


def load_clean(spark: SparkSession, args: Namespace) -> None:
    """Load the topic as plain text, routing invalid payloads to a dead-letter table."""
    deliveries_df = read_deliveries(spark, _build_topic(args))
    supervise(
        loader.load_with_dead_letter_table(
            deliveries_df, args.table, args.quarantine, args.checkpoint, args.interval
        )
    )


def load_records(spark: SparkSession, args: Namespace) -> None:
    """Load deduplicated broker messages with their broker-assigned ID and timestamp."""
    supervise(
        loader.load_broker_records(
            spark, _build_topic(args), args.table, args.checkpoint, args.interval
        )
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the topic to any Spark sink, as time-based shards or a single destination."""
    sink_args = (
        args.format,
        args.output,
        args.checkpoint,
        args.interval,
        dict(args.option),
    )
    options = {
        name: getattr(args, name) for name in ("prefix", "suffix", "split", "escape")
    }
    supervise(
        loader.export_logs(
            read_topic(spark, _build_topic(args)),
            *sink_args,
            clock=_get_clock_column(args),
            **options,
        )
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's raw payloads to text files."""
    options = {
        "by_day": args.by_day,
        "clock": _get_clock_column(args),
        "interval": args.interval,
    }
    supervise(
        loader.archive_logs(
            spark, _build_topic(args), args.output, args.checkpoint, **options
        )
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming summary of the topic in a table."""
    supervise(
        MONITORS[args.name](
            read_deliveries(spark, _build_topic(args)),
            args.table,
            args.checkpoint,
            args.interval,
        )
    )


def watch_new(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of message templates that appear on the topic but not in the stored shards."""
    deliveries_df = read_deliveries(spark, _build_topic(args))
    history_df = _read_shard_range(spark, args)
    supervise(
        monitors.watch_new_templates(
            deliveries_df,
            args.table,
            args.checkpoint,
            args.interval,
            history=history_df,
        )
    )


def merge_machines(spark: SparkSession, args: Namespace) -> None:
    """Merge machines and their change records into the lookup table, and output the active machines."""
    table = machines.ensure_machine_table(spark, args.table)
    if args.machines:
        machines.seed_machines(
            table, _read_input_table(spark, "machines", args.machines)
        )
    if args.changes:
        machines.merge_machine_changes(
            table, _read_input_table(spark, "machine_changes", args.changes)
        )
    _write_or_show(machines.read_current_machines(table), args)


def backfill_files(spark: SparkSession, args: Namespace) -> None:
    """Backfill rotated and compressed system logs into the sharded table by event date."""
    files_df = read_file_copies(spark, args.log_root)
    table = _get_partitioned_table(spark, args)
    backfill.backfill_rotated_files(
        files_df, _load_machines(spark, args), table, args.rejects, args.write_id
    )


def collect(spark: SparkSession, args: Namespace) -> None:
    """Split copied system logs into lines and write them to the log_lines input table."""
    backfill.ingest_log_lines(
        read_file_copies(spark, args.log_root),
        table_path(args.data, "log_lines"),
        args.rejects,
    )


def backfill_records(spark: SparkSession, args: Namespace) -> None:
    """Backfill collected lines into the sharded table as multiline records, including stack traces and dated lines."""
    lines_df = _read_input_table(spark, "log_lines", args.lines)
    changes_df = (
        _read_input_table(spark, "machine_changes", args.changes)
        if args.changes
        else None
    )
    backfill.backfill_multiline_records(
        lines_df,
        _load_machines(spark, args),
        changes_df,
        _get_partitioned_table(spark, args),
        args.write_id,
    )


def top_up(spark: SparkSession, args: Namespace) -> None:
    """Load only the recorded deliveries that are missing from the sharded table."""
    deliveries_df = _read_input_table(spark, "topic_messages", args.deliveries)
    is_before_first_shard = (
        F.date_format("received_at", args.suffix) < args.first
    ).eqNullSafe(True)
    backfill.load_missing_rows(
        deliveries_df.filter(~is_before_first_shard),
        _get_partitioned_table(spark, args),
        args.suffix,
        args.escape,
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Load a text archive into a single table."""
    backfill.replay_archive(
        args.archive,
        ensure_table(spark, f"{_qualified_database_name(args)}.{args.prefix}"),
        args.write_id,
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish log rows from the shards to the topic."""
    backfill.republish_log_rows(_read_shard_range(spark, args), _build_topic(args))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reprocess error rows that failed only because a text field held a number or a boolean."""
    print(
        "rewritten shards:",
        *corrections.repair_error_rows(
            _get_partitioned_table(spark, args), args.before
        ),
    )


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Backfill enrichment for rows that were stored before their machine was configured."""
    rewritten_shards = corrections.backfill_enrichment(
        _get_partitioned_table(spark, args), _load_machines(spark, args), args.before
    )
    print("rewritten shards:", *rewritten_shards)


def reshard(spark: SparkSession, args: Namespace) -> None:
    """Copy the sharded table into a table partitioned by event date."""
    target = ensure_table(spark, args.table, shards.RESHARDED_ROW_SCHEMA, "event_shard")
    shards.reshard_by_event_day(_get_partitioned_table(spark, args).read(), target)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy the daily tables with the given prefix into the sharded table."""
    source = Shards(spark, _qualified_database_name(args), args.prefix, "tables")
    print(
        "migrated shards:",
        *shards.migrate_daily_tables(source, _get_partitioned_table(spark, args)),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each shard."""
    rewritten_shards = shards.compact_shards(
        _get_partitioned_table(spark, args), before=args.before, sort_by=args.sort_by
    )
    print("rewritten shards:", *rewritten_shards)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move old shards to cold storage."""
    cold_table = ensure_table(
        spark,
        f"{_qualified_database_name(args)}.cold_{args.prefix}",
        partition_by="shard",
        location=args.cold,
    )
    print(
        "expired shards:",
        *shards.expire_shards(
            _get_partitioned_table(spark, args), cold_table, args.keep_days
        ),
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories that the sharded table no longer uses."""
    print(*_get_partitioned_table(spark, args).unused_folders(), sep="\n")


def search(spark: SparkSession, args: Namespace) -> None:
    """Search a range of shards for a phrase."""
    _write_or_show(
        search_logs(_read_shard_range(spark, args), args.phrase, args.first, args.last),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over a range of shards, exposed as the log_rows view."""
    _read_shard_range(spark, args).createOrReplaceTempView("log_rows")
    try:
        _write_or_show(spark.sql(args.query), args)
    finally:
        spark.catalog.dropTempView("log_rows")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or a model over the stored shards."""
    _write_or_show(REPORTS[args.name](_read_shard_range(spark, args)), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report or job over a directory of input tables."""
    _write_or_show(get_builtin_plans()[args.name](spark, args.data), args)


def get_builtin_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `logweir.plans` with the signature `(spark, data_dir)`, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "logweir.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_topic(args: Namespace) -> Topic:
    fields = RecordFields(**dict(args.topic_field)) if args.topic_field else None
    return Topic(args.topic, args.topic_format, dict(args.topic_option), fields)


def _get_clock_column(args: Namespace) -> Column | None:
    return F.col("received_at") if args.recorded_clock else None


def _read_line_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    sources = (system_sources(args.log_root) if args.log_root else {}) | dict(
        args.source
    )
    return shipper.stream_sources(spark, sources, args.max_age)


def _read_input_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(path)


def _load_machines(spark: SparkSession, args: Namespace) -> Machines:
    if args.machines:
        return _read_input_table(spark, "machines", args.machines)
    return {name: getattr(args, name) for name in MACHINE_FIELDS}


def _qualified_database_name(args: Namespace) -> str:
    return f"{args.catalog}.{args.database}" if args.catalog else args.database


def _get_partitioned_table(spark: SparkSession, args: Namespace) -> Table:
    return Shards(
        spark, _qualified_database_name(args), args.prefix
    ).partitioned_table()


def _read_shard_range(spark: SparkSession, args: Namespace) -> DataFrame:
    return Shards(
        spark,
        _qualified_database_name(args),
        args.prefix,
        args.layout,
        suffix=args.suffix,
    ).between(args.first, args.last)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
