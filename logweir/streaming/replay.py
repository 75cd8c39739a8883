"""Replay recorded deliveries to jobs that require input in `received_at` order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.folders import HadoopPath
from logweir.functions.aggregates import sum_bytes
from logweir.sources.tables import MAX_BATCH_BYTES

_QUANTILE_ERROR = 0.0001


def replay_in_order(
    deliveries: DataFrame,
    job: Callable[[DataFrame], StreamingQuery],
    work_dir: str,
    min_batches: int = 3,
) -> None:
    """Start `job` on a stream, feed it all `deliveries` in batches ordered by `received_at`, and stop it.

    Recorded files are unordered, so the data is first range-partitioned by time into the new directory `work_dir`,
    with at most roughly `MAX_BATCH_BYTES` of payloads per partition. Partitions are then moved into the stream's
    input directory one at a time. The job must use a processing-time trigger.
    """
    spark = deliveries.sparkSession
    received_micros = F.unix_micros("received_at")
    total_bytes = deliveries.agg(sum_bytes("payload")).first()[0] or 0
    num_batches = max(min_batches, -(-total_bytes // MAX_BATCH_BYTES))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = deliveries.select(received_micros.alias("at")).approxQuantile(
        "at", probabilities, _QUANTILE_ERROR
    )
    batch_index = F.size(
        F.filter(
            F.lit(boundaries).cast("array<bigint>"),
            lambda boundary: boundary < received_micros,
        )
    )

    root = HadoopPath.of(spark, work_dir).claim()
    staging_dir = root / "waiting"
    input_dir = (root / "released").make_folder()
    batched_deliveries = deliveries.withColumn(
        "stretch", F.format_string("%09d", batch_index)
    )
    batched_deliveries.write.parquet(str(staging_dir), partitionBy="stretch")
    query = job(
        spark.readStream.schema(deliveries.schema).parquet(
            str(input_dir), recursiveFileLookup=True
        )
    )
    try:
        for partition_dir in staging_dir.children():
            partition_dir.move_to(input_dir / partition_dir.name)
            # Wait twice: a file listing that started before the move can make the first call return early.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    root.discard()
