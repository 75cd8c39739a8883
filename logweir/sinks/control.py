"""Helpers for starting, triggering, checkpointing and monitoring streaming queries."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logweir.folders import ScratchDirectory, HadoopPath
from logweir.operators.rows import PAYLOAD_METRICS, status_counts
from logweir.sinks.staging import is_retry

FLUSH_INTERVAL = "10 seconds"

# Observed metrics that should be zero. A batch with a nonzero value is logged as a warning.
ERROR_METRICS = ("parse_errors", "type_errors", "unmatched_lines")

BatchWriter = Callable[[DataFrame, str], HadoopPath | None]

_log = logging.getLogger(__name__)


def with_trigger(
    writer: DataStreamWriter, interval: str | None = FLUSH_INTERVAL
) -> DataStreamWriter:
    """Trigger a micro-batch every `interval`. If `None`, process all available data and then stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def with_checkpoint(writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Set the checkpoint location, a shared directory, so the query resumes from its offsets after a restart."""
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint folder to save its position in")
    return writer.option("checkpointLocation", checkpoint)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Start a streaming query configured by `with_trigger` and `with_checkpoint`."""
    return with_trigger(with_checkpoint(writer, checkpoint), interval).start()


def foreach_batch(df: DataFrame, write_fn: BatchWriter) -> DataStreamWriter:
    """Call `write_fn` on each micro-batch with a write ID that is stable across retries and unique across streams.

    `write_fn` may return a directory that serves as its commit marker. The marker is deleted when the next batch
    starts, by which time Spark has committed the previous batch to the checkpoint and cannot replay it.

    If `df` has a `status` column, each batch's counts by status are logged, as a warning if it has invalid payloads.
    `write_fn` then receives the batch without that column, and its first action must consume the entire batch.
    """
    sc = df.sparkSession.sparkContext
    commit_marker: HadoopPath | None = None

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal commit_marker
        if isinstance(commit_marker, ScratchDirectory):
            commit_marker.discard()
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError("Spark did not say which query this batch belongs to")
        observation = Observation() if "status" in batch_df.columns else None
        if observation:
            batch_df = batch_df.observe(observation, *status_counts()).drop("status")
        commit_marker = write_fn(batch_df, f"{query_id}-{batch_id}")
        if commit_marker is not None and is_retry(commit_marker):
            # A previous attempt wrote the rows. The batch must still run to commit its state and report metrics.
            batch_df.write.format("noop").mode("append").save()
        # When Spark optimizes away an empty shuffle, it drops the observation too.
        if observation and observation._jo.getRow().length():
            log_counts(f"batch {batch_id} of {query_id}", observation.get)

    return df.writeStream.foreachBatch(write_batch)


def supervise(
    query: StreamingQuery,
    on_report: Callable[[int, dict[str, int]], None] | None = None,
    poll_seconds: float = 1,
) -> Counter[str]:
    """Wait for `query` to terminate, logging each batch's observed metrics, and return their totals.

    `on_report` is called with each batch's ID and counts. If the query fails, its exception is raised.
    """
    totals: Counter[str] = Counter()
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in _get_progress_since(query, last_batch_id):
            last_batch_id = progress.batchId
            if counts := {
                name: n
                for row in progress.observedMetrics.values()
                for name, n in row.asDict().items()
            }:
                totals.update(counts)
                # Loaders log their own metrics.
                if PAYLOAD_METRICS not in progress.observedMetrics:
                    log_counts(
                        f"batch {last_batch_id} of {query.name or query.id}", counts
                    )
                if on_report:
                    on_report(last_batch_id, counts)
    return totals


def log_counts(label: str, counts: dict[str, int]) -> None:
    """Log observed counts, as a warning if any of `ERROR_METRICS` is nonzero."""
    level = (
        logging.WARNING
        if any(counts.get(name) for name in ERROR_METRICS)
        else logging.INFO
    )
    _log.log(
        level, "%s: %s", label, ", ".join(f"{name}={n}" for name, n in counts.items())
    )


def _get_progress_since(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress reports for batches completed after `batch_id`, excluding idle reports."""
    latest = query.lastProgress
    if latest is None:
        return []
    # Fetching `recentProgress` is slow, and only needed if more than one batch has completed.
    reports = query.recentProgress if latest.batchId > batch_id + 1 else [latest]
    return [
        progress
        for progress in reports
        if progress.batchId > batch_id and "addBatch" in progress.durationMs
    ]
