"""Parsing of syslog lines (RFC 3164 without the priority prefix) and their timestamps, which omit the year."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import DAY, add_seconds

FIELDS = ("time", "host", "ident", "pid", "message")
MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
# The priority prefix is part of the wire format and is sometimes retained in log files.
PRIORITY_PREFIX = r"\A<[0-9]{1,3}>"

_TIME_AND_HOST_PATTERN = (
    r"\A([A-Z][a-z]{2} +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ \n]+) "
)
_IDENT_AND_PID_PATTERN = r"(?:([A-Za-z0-9_/.-]+)(?:\[([0-9]+)\])?: *)?"

# Maps IANA time zone names missing from Java's available zone IDs to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def is_syslog(line: Column) -> Column:
    """Check whether a line matches the syslog format. Everything after the host is optional."""
    return line.rlike(_TIME_AND_HOST_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a valid syslog line into an array of `FIELDS`. A missing ident or pid is an empty string.

    Inserting line feeds as delimiters takes one regex match per line, whereas extracting each field would take five.
    """
    delimited = F.regexp_replace(
        line, _TIME_AND_HOST_PATTERN + _IDENT_AND_PID_PATTERN, "$1\n$2\n$3\n$4\n"
    )
    return F.split(delimited, "\n", len(FIELDS))


def parse_timestamp_in_year(
    text: Column, year: Column, timezone: Column | None = None
) -> Column:
    """The instant of a time like `Mar  5 14:02:11` in `year` and `zone` (UTC); null if there is none."""
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(MONTHS))
    day, hour, minute, second = (
        F.substring(text, start, 2).try_cast("int") for start in (-11, -8, -5, -2)
    )
    # Reject second 60, which Spark would roll over to the next minute.
    parts = [year, month, day, hour, minute, F.when(second < 60, second)]
    return (
        F.try_make_timestamp(*parts)
        if timezone is None
        else F.try_make_timestamp(*parts, timezone)
    )


def parse_timestamp_near(
    text: Column, reference_ts: Column, timezone: Column | None = None
) -> Column:
    """Parse a timestamp without a year, choosing the latest candidate at most one day after `reference_ts`.

    The reference year and both adjacent years are tried, which handles year boundaries in either direction. The
    one-day tolerance allows for clock skew.
    """
    upper_bound = add_seconds(reference_ts, DAY)
    candidates = (
        parse_timestamp_in_year(text, F.year(reference_ts) + offset, timezone)
        for offset in (-1, 0, 1)
    )
    return F.greatest(
        *(F.when(candidate <= upper_bound, candidate) for candidate in candidates)
    )


def valid_timezone_or_null(spark: SparkSession, col_name: str) -> Column:
    """Return the time zone in `col_name` if it exactly matches an IANA name, otherwise null.

    Spark fails on unknown time zones, and accepts offsets and ambiguous abbreviations.
    """
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    quoted_zone_ids = ", ".join(
        f"'{name}'" for name in zone_ids if not name.startswith("SystemV/")
    )
    timezone = F.when(F.expr(f"`{col_name}` IN ({quoted_zone_ids})"), F.col(col_name))
    for alias, name in _ZONE_ALIASES.items():
        timezone = timezone.when(F.col(col_name) == alias, name)
    return timezone
