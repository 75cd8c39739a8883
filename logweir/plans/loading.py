"""Plans that run the loader and archiver against a recorded topic, or run their sinks in isolation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import shard_date
from logweir.operators.rows import format_rows
from logweir.operators.sharding import add_shard_name
from logweir.plans.payloads import (
    DECODED_SQL,
    DELIVERIES_SQL,
    FORMATTED_SQL,
    LOG_COLUMNS_SQL,
    formatted_sql,
)
from logweir.plans.workspace import Workspace, recorded_topic
from logweir.schemas import INPUT_TABLE_SCHEMAS, LOG_COLUMNS, LOG_ROW_SCHEMA
from logweir.sinks import files, log_tables
from logweir.sinks.control import supervise
from logweir.sources import topic as topic_source
from logweir.sources.archive import read_archive
from logweir.sources.tables import read_table
from logweir.streaming import loader

HISTORY_SQL = (
    "SELECT * REPLACE (time_stamp AT TIME ZONE 'UTC' AS time_stamp) FROM log_history"
)


def _start_loader(
    workspace: Workspace, data_dir: str, **options: object
) -> StreamingQuery:
    """Start the loader on the recorded topic. By default it makes a single pass using the recorded `received_at`."""
    options = {
        "database": workspace.database,
        "clock": F.col("received_at"),
        "interval": None,
        **options,
    }
    return loader.load_logs(
        workspace.spark,
        recorded_topic(data_dir),
        workspace.checkpoint("loader"),
        **options,
    )


def load_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic with the defaults: one shard per receipt day, with invalid payloads stored as error rows."""
    workspace = Workspace(spark)
    supervise(_start_loader(workspace, data_dir))
    return workspace.shards().read()


SHARDED_ROWS_SQL = f"""
SELECT strftime(received_at, 'daily_%Y%m%d') AS table_name, {LOG_COLUMNS_SQL} FROM ({FORMATTED_SQL})
"""


def export_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the topic to one directory per receipt day, as JSON Lines and as ORC, and read both back."""
    workspace, exports = Workspace(spark), []
    for sink_format in ("json", "orc"):
        deliveries = topic_source.read_topic(spark, recorded_topic(data_dir))
        path = workspace.path(sink_format)
        checkpoint = workspace.checkpoint(sink_format)
        clock = F.col("received_at")
        loader.export_logs(
            deliveries, sink_format, path, checkpoint, interval=None, clock=clock
        ).awaitTermination()
        exported = spark.read.load(
            path, sink_format, LOG_ROW_SCHEMA, recursiveFileLookup=True
        )
        destination = F.regexp_extract(
            "_metadata.file_path", "/([^/]+)/[^/]+$", 1
        ).alias("table_name")
        exports.append(
            exported.select(
                F.lit(sink_format).alias("format"), destination, *LOG_COLUMNS
            )
        )
    return reduce(DataFrame.union, exports)


EXPORTED_ROWS_SQL = (
    f"SELECT unnest(['json', 'orc']) AS format, * FROM ({SHARDED_ROWS_SQL})"
)


def load_by_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic sharded by processing time, as in production."""
    workspace = Workspace(spark)
    supervise(_start_loader(workspace, data_dir, clock=None))
    return workspace.shards().read()


def load_hourly_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into hourly shards by changing the suffix pattern, and return per-shard statistics.

    A recorded file may contain deliveries from every hour, so rows are repartitioned to avoid many small files.
    """
    workspace = Workspace(spark)
    supervise(_start_loader(workspace, data_dir, suffix="yyyyMMddHH", regroup=True))
    shards = workspace.shards().read().groupBy("table_name")
    return shards.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("time_stamp").isNull()).alias("untimed_rows"),
        F.min("time_stamp").alias("first_event"),
        F.max("time_stamp").alias("last_event"),
    )


HOURLY_SHARDS_SQL = f"""
SELECT strftime(received_at, 'daily_%Y%m%d%H') AS table_name, count(*) AS row_count,
       count(*) - count(time_stamp) AS untimed_rows, min(time_stamp) AS first_event,
       max(time_stamp) AS last_event
FROM ({FORMATTED_SQL}) GROUP BY ALL
"""


def flush_every(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all available data with a processing-time trigger, as in production, and count the rows per shard."""
    workspace = Workspace(spark)
    query = _start_loader(workspace, data_dir, interval="200 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    supervise(query)
    return (
        workspace.shards()
        .read()
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )


DAILY_SHARD_SIZES_SQL = f"""
SELECT strftime(received_at, 'daily_%Y%m%d') AS table_name, count(*) AS row_count
FROM ({DELIVERIES_SQL}) GROUP BY ALL
"""


def load_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a single table that already contains the log history."""
    workspace = Workspace(spark)
    table = workspace.table()
    table.append(read_table(spark, data_dir, "log_history"))
    supervise(_start_loader(workspace, data_dir, split=False))
    return table.read()


EXTENDED_HISTORY_SQL = f"""
SELECT {LOG_COLUMNS_SQL} FROM ({HISTORY_SQL}) UNION ALL SELECT {LOG_COLUMNS_SQL} FROM ({FORMATTED_SQL})
"""


def observe_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a single table and sum the loader's observed metrics across batches."""
    totals = supervise(_start_loader(Workspace(spark), data_dir, split=False))
    metric_names = ("deliveries", "ok_rows", "parse_errors", "type_errors")
    return spark.range(1).select(
        *(F.lit(totals[name]).cast("bigint").alias(name) for name in metric_names)
    )


STATUS_TOTALS_SQL = f"""
SELECT count(*) AS deliveries, count(*) FILTER (status = 'ok') AS ok_rows,
       count(*) FILTER (status = 'parse_error') AS parse_errors,
       count(*) FILTER (status = 'type_error') AS type_errors
FROM ({DECODED_SQL})
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unescaped rows into the log table and invalid payloads into a dead-letter table, and read both back."""
    workspace = Workspace(spark)
    tables = {
        "table": workspace.table_name("daily"),
        "quarantine": workspace.table_name("quarantine"),
    }
    deliveries = topic_source.read_topic(spark, recorded_topic(data_dir))
    supervise(
        loader.load_with_dead_letter_table(
            deliveries, *tables.values(), workspace.checkpoint("loader"), None
        )
    )
    valid, invalid = (
        spark.table(name).withColumn("destination", F.lit(label))
        for label, name in tables.items()
    )
    combined = valid.unionByName(invalid, allowMissingColumns=True)
    return combined.select("delivery_id", "destination", "error", *LOG_COLUMNS)


TABLE_AND_QUARANTINE_SQL = f"""
WITH decoded AS ({DECODED_SQL})
SELECT delivery_id, 'table' AS destination, error, {LOG_COLUMNS_SQL} FROM decoded WHERE status = 'ok'
UNION ALL BY NAME
SELECT delivery_id, 'quarantine' AS destination, error, payload AS message FROM decoded WHERE status <> 'ok'
"""


def stream_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, deduplicating redelivered messages."""
    workspace = Workspace(spark)
    deliveries = topic_source.read_topic(spark, recorded_topic(data_dir))
    table = workspace.table_name("daily")
    supervise(
        loader.load_without_redeliveries(
            deliveries, table, workspace.checkpoint("loader"), interval=None
        )
    )
    return spark.table(table)


DISTINCT_MESSAGES_SQL = f"""
SELECT message_id, {LOG_COLUMNS_SQL}
FROM ({formatted_sql("SELECT DISTINCT message_id, payload FROM topic_messages")})
"""


def archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's payloads as text, including malformed ones, and read the lines back."""
    workspace = Workspace(spark)
    archive_dir = workspace.path("archive")
    checkpoint = workspace.checkpoint("archiver")
    supervise(
        loader.archive_logs(
            spark, recorded_topic(data_dir), archive_dir, checkpoint, interval=None
        )
    )
    return read_archive(spark, archive_dir)


ARCHIVED_LINES_SQL = "SELECT unnest(string_split(coalesce(payload, ''), chr(10))) AS value FROM topic_messages"


def load_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader and archiver concurrently, and reconcile their output against the topic by day."""
    workspace = Workspace(spark)
    archive_dir = workspace.path("archive")
    checkpoint = workspace.checkpoint("archiver")
    archiver = loader.archive_logs(
        spark,
        recorded_topic(data_dir),
        archive_dir,
        checkpoint,
        by_day=True,
        clock=F.col("received_at"),
        interval=None,
    )
    try:
        supervise(_start_loader(workspace, data_dir))
        supervise(archiver)
    finally:
        archiver.stop()

    day_col, row_count = "receipt_day", F.count("*")
    delivered = read_table(spark, data_dir, "topic_messages").groupBy(
        F.to_date("received_at").alias(day_col)
    )
    loaded = (
        workspace.shards()
        .partitioned_table()
        .read()
        .groupBy("shard")
        .agg(row_count.alias("table_rows"))
    )
    archived = read_archive(spark, archive_dir, by_day=True).groupBy(day_col)
    sizes = archived.agg(
        row_count.alias("archive_lines"),
        F.sum(F.octet_length("value") + 1).alias("archive_bytes"),
    )
    return (
        delivered.agg(row_count.alias("deliveries"))
        .join(
            loaded.select(shard_date("shard").alias(day_col), "table_rows"),
            day_col,
            "full",
        )
        .join(sizes, day_col, "full")
        .fillna(0)
    )


DAILY_RECONCILIATION_SQL = f"""
SELECT received_at::DATE AS receipt_day, count(*) AS deliveries, count(*) AS table_rows,
       sum(len(string_split(coalesce(payload, ''), chr(10))))::BIGINT AS archive_lines,
       sum(strlen(coalesce(payload, '')) + 1)::BIGINT AS archive_bytes
FROM ({DELIVERIES_SQL}) GROUP BY ALL
"""


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and write its deliveries to Parquet, which stores any payload losslessly."""
    workspace = Workspace(spark)
    deliveries = topic_source.read_topic(spark, recorded_topic(data_dir))
    supervise(
        files.write_output(
            deliveries,
            "parquet",
            workspace.path("copy"),
            workspace.checkpoint("copy"),
            None,
        )
    )
    return spark.read.schema(INPUT_TABLE_SCHEMAS["topic_messages"]).parquet(
        workspace.path("copy")
    )


RECORDED_DELIVERIES_SQL = f"SELECT delivery_id, message_id, published_at, received_at, payload FROM ({DELIVERIES_SQL})"


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the sharded log table, request it again, and count rows per shard to show creation is idempotent."""
    workspace = Workspace(spark)
    workspace.stored_history(data_dir)
    return (
        workspace.shards()
        .partitioned_table()
        .read()
        .groupBy("shard")
        .agg(F.count("*").alias("row_count"))
    )


HISTORY_SHARD_SIZES_SQL = (
    "SELECT shard, count(*) AS row_count FROM log_history GROUP BY shard"
)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded topic into a single table in one batch."""
    table = Workspace(spark).table()
    log_tables.write_table(
        format_rows(read_table(spark, data_dir, "topic_messages")), table
    )
    return table.read()


LOADED_ROWS_SQL = f"SELECT {LOG_COLUMNS_SQL} FROM ({FORMATTED_SQL})"


def write_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded topic into one catalog table per day in one batch."""
    shards = Workspace(spark).shards(layout="tables")
    log_rows = format_rows(
        read_table(spark, data_dir, "topic_messages"), keep=["received_at"]
    )
    log_tables.write_sharded(add_shard_name(log_rows), shards, F.col("shard"))
    return shards.read()


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recorded topic by receipt day in one batch, and read the lines back."""
    archive_dir = Workspace(spark).path("archive")
    files.write_archive(
        read_table(spark, data_dir, "topic_messages"),
        archive_dir,
        day=F.to_date("received_at"),
    )
    return read_archive(spark, archive_dir, by_day=True)


ARCHIVED_LINES_BY_DAY_SQL = f"""
SELECT unnest(string_split(coalesce(payload, ''), chr(10))) AS value, received_at::DATE AS receipt_day
FROM ({DELIVERIES_SQL})
"""
