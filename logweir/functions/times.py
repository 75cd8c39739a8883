"""Timestamp parsing, bucketing and formatting. These expressions never raise an error on any input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

DAILY_SUFFIX = "yyyyMMdd"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssxxx"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_ISO_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
_NUMBER_PATTERN = r"(\d+)\.?(\d*)[eE]?(.*)"
# Valid timestamp range in epoch microseconds: the start of year 1 to the end of year 9999.
_FIRST_MICRO = -62_135_596_800_000_000
_LAST_MICRO = 253_402_300_799_999_999


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, as UTC unless it has an offset. Return null for any other input.

    A plain cast would read `14:02:11` as a time today and `2016` as January 1. Precision is truncated to microseconds.
    """
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp"))


def parse_epoch_timestamp(text: Column) -> Column:
    """Parse the text of a JSON number as epoch seconds, truncated to microsecond precision.

    The decimal point is shifted with string operations, since a double or a decimal would round a long number.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    micros_length = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
        + 6
    )
    # Twenty digits already overflow a bigint, so longer numbers still become null after capping the length.
    micros_digits = F.rpad(
        digits, F.least(F.greatest(micros_length, F.lit(0)), F.lit(20)).cast("int"), "0"
    )
    sign = F.when(text.startswith("-"), "-0").otherwise("0")
    return F.when(
        text.isNotNull(),
        F.timestamp_micros(F.concat(sign, micros_digits).try_cast("bigint")),
    )


def valid_timestamp_or_null(timestamp: Column) -> Column:
    """Return `timestamp` if it is in years 1 to 9999, otherwise null. Rejects epoch milliseconds parsed as seconds."""
    return F.when(
        F.unix_micros(timestamp).between(_FIRST_MICRO, _LAST_MICRO), timestamp
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact for every bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`, counted from the epoch."""
    return floor_div(F.unix_seconds(timestamp), bucket_seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def shard_date(shard: Column | str) -> Column:
    """Parse the date from the `yyyyMMdd` prefix of a daily or finer-grained shard name."""
    return F.to_date(
        F.try_to_timestamp(
            F.substring(shard, 1, len(DAILY_SUFFIX)), F.lit(DAILY_SUFFIX)
        )
    )
