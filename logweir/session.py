"""Spark session settings that the library's results depend on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Shards, windows and timestamps without a time zone all use UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects with duplicate keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only affect performance. `build_session` uses them as defaults.
TUNING_SETTINGS = {
    # Unlike Spark's default encoding, this lets predicate pushdown on timestamps skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Monitors rebuild their query plans for every batch, and capturing each column's call site adds overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to a running session. Called by every source and table in the library."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a configured session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("logweir").config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
