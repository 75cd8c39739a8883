"""Shard assignment for log rows.

Rows are sharded by processing time, never by event time. This gives error rows, which have no event
time, a destination, and prevents late-arriving rows from reopening an old shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import DAILY_SUFFIX, DAY, time_slot
from logweir.session import configure

HASH_BUCKETS = 8


def add_received_at(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set `received_at` to `clock`, falling back to the processing time if `clock` is omitted or null.

    Streaming queries checkpoint each batch's processing time with its offsets, so a replay gets the same value.
    """
    now = F.current_timestamp()
    return df.withColumn(
        "received_at", now if clock is None else F.coalesce(clock, now)
    )


def assign_day_window(
    df: DataFrame, clock: str = "received_at", name: str = "window"
) -> DataFrame:
    """Add the UTC day bounds of column `clock` as `<name>_start` and `<name>_end`, keeping null-timestamp rows."""
    midnight = time_slot(clock, DAY) * DAY
    bounds = {f"{name}_start": midnight, f"{name}_end": midnight + DAY}
    return df.withColumns(
        {column: F.timestamp_seconds(seconds) for column, seconds in bounds.items()}
    )


def table_name(prefix: str, shard: Column) -> Column:
    """Build a shard's table name, such as `daily_20240101`."""
    return F.concat(F.lit(f"{prefix}_"), shard)


def add_shard_name(
    df: DataFrame,
    clock: str = "received_at",
    prefix: str = "daily",
    suffix: str = DAILY_SUFFIX,
) -> DataFrame:
    """Add `shard` (column `clock` formatted with the date pattern `suffix`) and `table_name`.

    The pattern alone sets the granularity: `yyyyMMddHH` produces hourly shards.
    """
    validate_suffix(configure(df.sparkSession), suffix)
    with_shard = df.withColumn("shard", F.date_format(clock, suffix))
    return with_shard.withColumn("table_name", table_name(prefix, F.col("shard")))


def hash_bucket(key: str, num_buckets: int = HASH_BUCKETS) -> Column:
    """Return the hash partition of `key`, for tables with one row per machine and no time partitioning."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string")


def filter_shard_names(
    spark: SparkSession, names: Iterable[str], suffix: str
) -> list[str]:
    """Return the `names` in the format of `suffix`, also requiring a valid date if it starts with `DAILY_SUFFIX`."""
    sample = validate_suffix(spark, suffix)
    date_length = len(DAILY_SUFFIX) * suffix.startswith(DAILY_SUFFIX)
    matches = (
        name
        for name in names
        if _to_name_pattern(name[date_length:])
        == _to_name_pattern(sample[date_length:])
    )
    return [
        name
        for name in matches
        if not date_length or _is_valid_date(name[:date_length])
    ]


def validate_suffix(spark: SparkSession, suffix: str) -> str:
    """Return sample output for a date pattern. Raise `ValueError` if it is invalid in Spark or in a table name."""
    try:
        sample = spark.sql(
            "VALUES (date_format(TIMESTAMP '2001-02-03 04:05:06', ?))", [suffix]
        ).collect()[0][0]
    except PySparkException as error:
        raise ValueError(
            f"the suffix {suffix!r} is not a valid date pattern"
        ) from error
    if not re.fullmatch(r"[A-Za-z0-9_]+", sample or ""):
        raise ValueError(
            f"the suffix {suffix!r} gives {sample!r}: not only letters, digits and underscores"
        )
    return sample


def _to_name_pattern(name: str) -> str:
    return re.sub("[a-z]+", "a", re.sub("[0-9]+", "0", name.lower()))


def _is_valid_date(text: str) -> bool:
    try:
        return bool(
            re.fullmatch("[0-9]{8}", text) and datetime.strptime(text, "%Y%m%d")
        )
    except ValueError:
        return False
