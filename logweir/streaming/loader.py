"""Load the topic into log tables and the raw archive. Malformed payloads never fail a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.folders import HadoopPath
from logweir.functions.times import DAILY_SUFFIX
from logweir.operators.filters import filter_not_null
from logweir.operators.joins import Lookup
from logweir.operators.rows import OK, format_rows, observe_errors
from logweir.operators.sharding import add_shard_name, add_received_at
from logweir.schemas import LOG_COLUMNS, LOG_ROW_SCHEMA
from logweir.sinks.control import FLUSH_INTERVAL, foreach_batch, start
from logweir.sinks.files import write_archive, write_destinations
from logweir.sinks.log_tables import Shards, write_sharded, write_table
from logweir.sinks.tables import Table, append_to_tables, validate_name, ensure_table
from logweir.sources.topic import Topic, read_topic
from logweir.streaming.state import each_materialized_batch, state_store_config

MESSAGE_ROW_SCHEMA = f"message_id BIGINT, {LOG_ROW_SCHEMA}"
BROKER_ROW_SCHEMA = f"broker_id STRING, published_at TIMESTAMP, {LOG_ROW_SCHEMA}"
DELIVERY_ROW_SCHEMA = f"delivery_id BIGINT, {LOG_ROW_SCHEMA}"
QUARANTINE_ROW_SCHEMA = "delivery_id BIGINT, error STRING, message STRING"


def load_logs(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    *,
    catalog: str | None = None,
    database: str = "logs",
    prefix: str = "daily",
    suffix: str = DAILY_SUFFIX,
    split: bool = True,
    layout: str = "partitions",
    regroup: bool = False,
    clock: Column | None = None,
    escape: bool = True,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append one log row or error row for each delivery, reporting the counts by status for each batch.

    With `split`, rows are routed by processing time to the shard `<prefix>_<suffix>`, where `suffix` is a date
    pattern. See `Shards` for `layout` and `regroup`. `clock` overrides the processing time when replaying
    recorded deliveries. Without `split`, all rows go to the table `<prefix>`. The database and tables are
    created on demand, and existing data is preserved.
    """
    database = (
        f"{catalog}.{validate_name(database)}" if catalog else validate_name(database)
    )
    shards = Shards(spark, database, prefix, layout, regroup, suffix)
    deliveries = read_topic(spark, topic)
    if split:
        return load_sharded(
            deliveries, shards, checkpoint, suffix, clock, escape, interval
        )
    return load_static(
        deliveries,
        ensure_table(spark, f"{database}.{prefix}"),
        checkpoint,
        escape,
        interval,
    )


def load_sharded(
    deliveries: DataFrame,
    shards: Shards,
    checkpoint: str,
    suffix: str = DAILY_SUFFIX,
    clock: Column | None = None,
    escape: bool = True,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Load any stream with a `payload` column into shards, like `load_logs` with `split=True`."""
    rows = observe_errors(
        format_rows(add_received_at(deliveries, clock), escape, keep=["received_at"])
    )
    return write_sharded(
        add_shard_name(rows, suffix=suffix),
        shards,
        F.col("shard"),
        checkpoint,
        interval,
    )


def load_static(
    deliveries: DataFrame,
    table: Table,
    checkpoint: str,
    escape: bool = True,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Load any stream with a `payload` column into a single table, like `load_logs` with `split=False`."""
    return write_table(
        observe_errors(format_rows(deliveries, escape)), table, checkpoint, interval
    )


def export_logs(
    deliveries: DataFrame,
    sink_format: str,
    output_dir: str | None,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    options: Mapping[str, str] | None = None,
    *,
    prefix: str = "daily",
    suffix: str = DAILY_SUFFIX,
    split: bool = True,
    clock: Column | None = None,
    escape: bool = True,
) -> StreamingQuery:
    """Write `load_logs` rows to any Spark sink, with destinations `<prefix>_<suffix>`, or `<prefix>` without `split`.

    For file formats such as `json` or `orc`, each destination is a subdirectory of `output_dir`, written exactly once.
    Without `output_dir`, the format names a connector, and `{name}` in `options` is replaced by the destination, as in
    `dbtable=logs.{name}`. Connector writes are at-least-once: an interrupted batch may be written twice.

    ORC cannot store timestamps in the last second of 1969 or from 5 to 14 October 1582, and shifts them forward.
    """
    rows = observe_errors(
        format_rows(add_received_at(deliveries, clock), escape, keep=["received_at"])
    )
    table_name = F.col("table_name") if split else F.lit(prefix).alias("table_name")
    routed = add_shard_name(rows, prefix=validate_name(prefix), suffix=suffix).select(
        table_name, "status", *LOG_COLUMNS
    )
    return write_destinations(
        routed,
        "table_name",
        sink_format,
        output_dir,
        checkpoint,
        interval,
        options or {},
    )


def archive_logs(
    spark: SparkSession,
    topic: Topic,
    archive_dir: str,
    checkpoint: str,
    *,
    by_day: bool = False,
    clock: Column | None = None,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write every raw payload to text files, partitioned by day of receipt if `by_day` is set."""
    deliveries = add_received_at(read_topic(spark, topic), clock)
    return write_archive(
        deliveries,
        archive_dir,
        checkpoint,
        interval,
        F.to_date("received_at") if by_day else None,
    )


def load_with_dead_letter_table(
    deliveries: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Load valid rows, unescaped, into `table`, and route malformed payloads to `quarantine` with their error.

    Both tables include `delivery_id`. Each batch is decoded and written in a single pass for both tables.
    """
    spark = deliveries.sparkSession
    tables = {
        "table": ensure_table(spark, table, DELIVERY_ROW_SCHEMA),
        "quarantine": ensure_table(spark, quarantine, QUARANTINE_ROW_SCHEMA),
    }
    rows = observe_errors(
        format_rows(deliveries, escape=False, keep=["delivery_id", "error"])
    )
    routed = rows.withColumn(
        "destination", F.when(F.col("status") == OK, "table").otherwise("quarantine")
    )
    staging_dir = tables["table"].location / "_appends"

    def write_batch(batch: DataFrame, write_id: str) -> HadoopPath:
        return append_to_tables(
            batch, "destination", tables.__getitem__, staging_dir, write_id
        )

    return start(foreach_batch(routed, write_batch), checkpoint, interval)


def load_without_redeliveries(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    horizon: str | None = None,
) -> StreamingQuery:
    """Deduplicate redeliveries and store each message once, with its `message_id`.

    Identical payloads with different or null IDs are distinct events and are all kept. The state holds an ID and a
    digest per message indefinitely, unless `horizon`, such as `7 days`, gives the topic's redelivery window. The
    horizon uses processing time, so late deliveries are never dropped. Expiring state has a cost: payloads are
    then shuffled, and all duplicates of a message go to a single task.
    """
    target = ensure_table(deliveries.sparkSession, table, MESSAGE_ROW_SCHEMA)
    if not horizon:
        return _load_deduplicated(
            deliveries, ["message_id"], target, checkpoint, interval
        )
    digest = F.when(F.col("message_id").isNull(), F.expr("BINARY(uuid())")).otherwise(
        _payload_hash()
    )
    keyed = add_received_at(
        deliveries.select("message_id", "payload", digest.alias("digest"))
    )
    messages = keyed.withWatermark(
        "received_at", horizon
    ).dropDuplicatesWithinWatermark(["message_id", "digest"])
    with state_store_config(target.spark):
        return write_table(
            observe_errors(format_rows(messages, keep=["message_id"])),
            target,
            checkpoint,
            interval,
        )


def load_broker_records(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Store each broker message once, with the `broker_id` and `published_at` mapped in `topic.fields`.

    Records are deduplicated on ID, publish time and payload, however far apart they arrive. Records without an
    ID are all kept.
    """
    target = ensure_table(spark, table, BROKER_ROW_SCHEMA)
    return _load_deduplicated(
        read_topic(spark, topic),
        ["broker_id", "published_at"],
        target,
        checkpoint,
        interval,
    )


def _payload_hash() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _load_deduplicated(
    deliveries: DataFrame,
    key_cols: Sequence[str],
    table: Table,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Append rows deduplicated on payload and `key_cols`, whose first column is the ID.

    Streaming `dropDuplicates` would shuffle every payload and skew one task with all copies of a message stuck in a
    redelivery loop. Instead, the stream counts deliveries by key using map-side partial aggregation, and passes
    each batch the running totals of the few keys seen more than once. Such a message is new only if all of its
    deliveries are in the current batch. The remaining rows are never shuffled.
    """
    dedup_key = F.when(
        F.col(key_cols[0]).isNotNull(),
        F.struct(*key_cols, _payload_hash().alias("digest")),
    )
    keyed = deliveries.withColumn("key", dedup_key)
    totals = (
        keyed.filter(F.col(key_cols[0]).isNotNull())
        .groupBy("key")
        .agg(F.count("*").alias("total"))
    )
    rows = observe_errors(format_rows(keyed, keep=["key", *key_cols]))

    def append_new_messages(batch: DataFrame, write_id: str) -> HadoopPath:
        duplicate_keys = Lookup.measure(
            filter_not_null(batch, "total").select("key", "total")
        )
        batch_rows = batch.filter(F.col("total").isNull()).drop("total")
        batch_counts = (
            duplicate_keys.join(batch_rows, ["key"], "inner")
            .groupBy(*batch_rows.columns, "total")
            .count()
        )
        first_seen = batch_counts.filter(F.col("count") == F.col("total")).select(
            batch_rows.columns
        )
        return table.append(
            duplicate_keys.join(batch_rows, ["key"], "anti").unionByName(first_seen),
            write_id,
        )

    combined = rows.unionByName(totals.filter("total > 1"), allowMissingColumns=True)
    with state_store_config(table.spark):
        return start(
            each_materialized_batch(combined, append_new_messages).outputMode("update"),
            checkpoint,
            interval,
        )
