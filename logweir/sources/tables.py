"""Readers for the fleet's input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.schemas import INPUT_TABLE_SCHEMAS
from logweir.session import configure

# Cap the input per micro-batch so that progress is checkpointed while processing a backlog.
MAX_BATCH_BYTES = 256 << 30

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return (
        file_stream_reader(spark)
        .schema(INPUT_TABLE_SCHEMAS[name])
        .parquet(to_glob_pattern(table_path(data_dir, name)))
    )


def file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a file stream reader with micro-batches limited by `options`, or by `MAX_BATCH_BYTES` by default."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        # By default, Spark lists each batch's files with one task per file, which takes longer than reading them.
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(16, 2 * spark.sparkContext.defaultParallelism)
        )
    default_options = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return configure(spark).readStream.options(**{**default_options, **options})


def to_glob_pattern(path: str) -> str:
    """Convert a path that may be a single Parquet file to a glob, since Spark streams only directories and globs."""
    return (
        path.removesuffix(".parquet") + ".{parquet}"
        if path.endswith(".parquet")
        else path
    )
