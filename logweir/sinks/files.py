"""Writers built on Spark's native sinks: text archives, file output in any format, and connectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.folders import HadoopPath
from logweir.functions.times import ISO_MICROS
from logweir.scratch import materialize, temporary_space
from logweir.sinks.control import FLUSH_INTERVAL, foreach_batch, start
from logweir.sinks.staging import append_files

ARCHIVE_PAYLOADS_PER_FILE = 100_000


def write_output(
    df: DataFrame,
    sink_format: str,
    output_dir: str | None,
    checkpoint: str | None = None,
    interval: str | None = FLUSH_INTERVAL,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> StreamingQuery | None:
    """Append `df` in `sink_format`. Return the started query for a stream, or `None` after a batch write."""
    writer = (
        (df.writeStream if df.isStreaming else df.write)
        .format(sink_format)
        .options(**options or {})
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if output_dir:
        _check_folder_ownership(df, output_dir, checkpoint)
        writer = writer.option("path", output_dir)
    if df.isStreaming:
        return start(writer, checkpoint, interval)
    writer.mode("append").save()
    return None


def write_destinations(
    df: DataFrame,
    route_col: str,
    sink_format: str,
    output_dir: str | None,
    checkpoint: str,
    interval: str | None,
    options: Mapping[str, str],
) -> StreamingQuery:
    """Append each row of a stream to the destination named in `route_col`, creating destinations on demand.

    Each destination is a subdirectory of `output_dir` if that is set. Otherwise it is a connector target,
    configured by substituting the destination name for `{name}` in `options`.
    """

    def write_to_directories(batch_df: DataFrame, write_id: str) -> HadoopPath:
        # Text formats truncate timestamps to milliseconds by default.
        opts = {"format": sink_format, "timestampFormat": ISO_MICROS, **options}
        return append_files(
            batch_df, root, write_id, route_col, plain_names=True, **opts
        )

    def write_to_connector(batch_df: DataFrame, write_id: str) -> None:
        with temporary_space(batch_df.sparkSession):
            staged_df = materialize(batch_df)
            for (name,) in staged_df.select(route_col).distinct().collect():
                opts = {
                    key: value.replace("{name}", name) for key, value in options.items()
                }
                staged_df.filter(F.col(route_col) == name).drop(route_col).write.save(
                    format=sink_format, mode="append", **opts
                )

    root = (
        HadoopPath.of(df.sparkSession, output_dir).make_folder() if output_dir else None
    )
    return start(
        foreach_batch(df, write_to_directories if root else write_to_connector),
        checkpoint,
        interval,
    )


def write_archive(
    deliveries_df: DataFrame,
    output_dir: str,
    checkpoint: str | None = None,
    interval: str | None = FLUSH_INTERVAL,
    day: Column | None = None,
) -> StreamingQuery | None:
    """Write each `payload` unchanged as newline-terminated text. Nulls are written as empty strings.

    If the date column `day` is given, the output is partitioned by it.
    """
    value_cols = [F.coalesce("payload", F.lit("")).alias("value")]
    partition_cols = {} if day is None else {"receipt_day": day}
    options = {"maxRecordsPerFile": str(ARCHIVE_PAYLOADS_PER_FILE)}
    archive_df = deliveries_df.withColumns(partition_cols).select(
        *value_cols, *partition_cols
    )
    return write_output(
        archive_df,
        "text",
        output_dir,
        checkpoint,
        interval,
        list(partition_cols),
        options,
    )


def _check_folder_ownership(
    df: DataFrame, output_dir: str, checkpoint: str | None
) -> None:
    """Raise `ValueError` if writing to `output_dir` would cause silent data loss.

    Spark's streaming file sink keeps a metadata log in the output directory. Readers see only the files in that
    log, and a stream with a new checkpoint skips any batch IDs already recorded there.
    """
    output_path = HadoopPath.of(df.sparkSession, output_dir)
    has_metadata_log = bool((output_path / "_spark_metadata").children())
    if not df.isStreaming:
        if has_metadata_log:
            raise ValueError(
                f"{output_dir} belongs to a stream, so readers would not see a batch written there"
            )
    elif (
        checkpoint
        and not (HadoopPath.of(df.sparkSession, checkpoint) / "offsets").children()
    ):
        if has_metadata_log or output_path.children():
            raise ValueError(
                f"{output_dir} holds another writer's output; a new stream needs a folder of its own"
            )
