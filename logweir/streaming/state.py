"""Shared helpers for stateful streaming jobs: state store configuration and summary table updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.folders import HadoopPath
from logweir.functions.times import DAY, HOUR, add_seconds, time_slot
from logweir.scratch import materialize, temporary_space
from logweir.session import default_settings
from logweir.sinks.control import BatchWriter, foreach_batch, start
from logweir.sinks.staging import list_completed_writes, stage_once
from logweir.sinks.tables import Table, ensure_table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_OUT_OF_RANGE_BUCKET = "other"


class TimeBuckets(NamedTuple):
    """Time partitioning for a summary table, so that a batch reads and rewrites only the buckets it affects.

    Higher log volumes need shorter buckets, but the size cannot change for an existing table. Timestamps outside
    `years` share one bucket, so misconfigured clocks cannot create an unbounded number of partitions.
    """

    seconds: int = HOUR
    years: range = range(2000, 2100)

    def of(self, timestamp: Column | str) -> Column:
        """Return a timestamp's bucket name. Names sort chronologically, with the null/out-of-range bucket last."""
        start = F.timestamp_seconds(time_slot(timestamp, self.seconds) * self.seconds)
        is_in_range = F.year(start).between(self.years[0], self.years[-1])
        return F.when(is_in_range, F.date_format(start, "yyyyMMddHHmmss")).otherwise(
            _OUT_OF_RANGE_BUCKET
        )

    def place(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add a `bucket` column derived from `timestamp_col`."""
        return df.withColumn("bucket", self.of(timestamp_col))

    def may_follow(self, timestamp: Column) -> Column:
        """Return whether a row's `bucket` can contain events at or after `timestamp`."""
        return (F.col("bucket") >= self.of(timestamp)) | (
            F.year(add_seconds(timestamp, -self.seconds)) < self.years[0]
        )


HOURLY, DAILY = TimeBuckets(), TimeBuckets(DAY)


def state_store_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in this context, unless the session configures another.

    The number of shuffle partitions is fixed when a checkpoint is created, and each has its own state store. On a
    cluster that number is left to the operator; a local session defaults to one partition per core.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, settings)


def get_or_create_summary_table(spark: SparkSession, name: str, schema: str) -> Table:
    """Open or create a mutable table partitioned by `bucket`. Updates rewrite whole partitions."""
    return ensure_table(spark, name, schema, partition_by="bucket")


def get_or_compute_snapshot(
    spark: SparkSession, checkpoint: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of `compute` from the stream's first run, stored under `name` in the checkpoint directory."""
    snapshot_dir = HadoopPath.of(spark, checkpoint) / name
    if not list_completed_writes(snapshot_dir):
        with temporary_space(spark):
            stage_once(compute(), snapshot_dir, name)
    return spark.read.parquet(str(list_completed_writes(snapshot_dir)[0]))


def each_materialized_batch(
    stream_df: DataFrame,
    update: BatchWriter,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Like `foreach_batch`, for an `update` that reads the batch, or the result of `reduce`, multiple times.

    The batch is materialized and read back in the job's own session, where adaptive query execution is available.
    That copy and anything else `update` materializes are deleted when it returns.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, write_id: str) -> HadoopPath | None:
        with temporary_space(spark):
            return update(
                materialize(reduce(batch_df) if reduce else batch_df, spark), write_id
            )

    return foreach_batch(stream_df, write_batch)


def fold_in(
    table: Table,
    combine: Callable[[DataFrame], DataFrame],
    news: DataFrame,
    write_id: str,
) -> None:
    """Merge the rows of `news` into `table` using `combine`, rewriting and compacting the affected partitions."""
    if partitions := table.partitions_of(news):
        table.replace(
            combine(table.read(partitions).unionByName(news)).hint(
                "rebalance", "bucket"
            ),
            partitions,
            write_id,
        )


def upsert_summary_stream(
    totals: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    table: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Write a streaming aggregate to `table`, upserting the groups that each batch changes.

    There is no watermark, so late data updates its group regardless of age. The aggregate emits totals rather
    than increments, so replaying a batch is idempotent.
    """
    spark = totals.sparkSession
    target = get_or_create_summary_table(
        spark, table, ", ".join(f"{name} {dtype}" for name, dtype in totals.dtypes)
    )

    def upsert_batch(updates_df: DataFrame, write_id: str) -> None:
        target.upsert(updates_df.withColumn("bucket", bucket), keys, write_id)

    with state_store_config(spark):
        return start(
            each_materialized_batch(totals, upsert_batch).outputMode("update"),
            checkpoint,
            interval,
        )
