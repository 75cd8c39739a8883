"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Whatever is written here outlives any executor. Results are read from it lazily, so it is left in place when a
job ends; give the folder an expiry rule.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.folders import HadoopPath

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_codec: ContextVar[str | None] = ContextVar("codec", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_temporary_folder.get() or shared_folder(spark)}/logweir-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_space(spark: SparkSession) -> Iterator[None]:
    """Redirect materialized data to a temporary directory that is deleted on exit. Required for streaming jobs."""
    temp_dir = HadoopPath.of(spark, new_scratch_path(spark, "batch")).claim()
    token = _temporary_folder.set(str(temp_dir))
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        temp_dir.discard()


@contextmanager
def tight_compression() -> Iterator[None]:
    """Use Zstandard compression for data materialized in this context. Useful for repeated, text-heavy writes."""
    token = _codec.set("zstd")
    try:
        yield
    finally:
        _codec.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the shared directory and read it back using `spark` (by default, its own session).

    This evaluates the DataFrame once, truncates its lineage and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(rows, new_scratch_path(spark, "rows"), spark)


def materialize_with_sum(rows: DataFrame, value_col: Column) -> tuple[DataFrame, float]:
    """Materialize `rows` and sum `value_col` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(value_col).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


def materialize_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and, in the same pass, count all rows or only those matching `condition`."""
    return materialize_with_sum(
        rows, F.lit(1) if condition is None else condition.cast("int")
    )


def keeps_only_its_result(
    algorithm: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an iterative DataFrame algorithm to materialize its result and delete its intermediate data."""

    @wraps(algorithm)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        result_path = new_scratch_path(spark, "rows")
        with temporary_space(spark):
            return _write_and_read(algorithm(rows, *args, **kwargs), result_path, spark)

    return wrapper


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path, compression=_codec.get())
    return spark.read.schema(rows.schema).parquet(path)
