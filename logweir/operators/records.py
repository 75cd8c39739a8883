"""Parse raw lines into records, and serialize records as JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweir.functions import syslog
from logweir.functions.tags import BAN_TAG
from logweir.functions.times import (
    ISO_MICROS,
    ISO_SECONDS,
    parse_iso_timestamp,
    valid_timestamp_or_null,
)
from logweir.schemas import MESSAGE_KEYS
from logweir.session import configure

DATED_LINE_PATTERN = (
    r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) "
    r"([A-Za-z0-9_/.-]+) *(?:\[([0-9]+)\])?: *(.*)"
)


def parse_syslog(lines: DataFrame, keep_time_key: bool = True) -> DataFrame:
    """Parse each `line`, adding `matched, time, host, ident, pid, message`.

    Lines that do not match the format are kept, with `matched` false and null fields. Nothing is trimmed: `time`
    keeps its original text (or is dropped if `keep_time_key` is false), and an empty message is not set to null.
    """
    with_fields = lines.withColumn(
        "matched", syslog.is_syslog(F.col("line"))
    ).withColumn(
        "_fields", F.when(F.col("matched"), syslog.split_fields(F.col("line")))
    )
    fields = {name: F.get("_fields", index) for index, name in enumerate(syslog.FIELDS)}
    fields |= {name: _empty_to_null(fields[name]) for name in ("ident", "pid")}
    parsed = with_fields.withColumns(fields).drop("_fields")
    return parsed if keep_time_key else parsed.drop("time")


def syslog_records(lines: DataFrame) -> DataFrame:
    """Apply `parse_syslog` and keep only the lines that match the format."""
    return parse_syslog(lines).filter("matched").drop("matched")


def drop_unmatched(parsed: DataFrame, observation: Observation | str) -> DataFrame:
    """Keep only `matched` lines, reporting the counts `lines` and `unmatched_lines` as observed metrics.

    Call this after any join: Spark prunes a join that turns out empty, along with the observations beneath it.
    """
    counts = F.count("*").alias("lines"), F.count_if(~F.col("matched")).alias(
        "unmatched_lines"
    )
    return parsed.observe(observation, *counts).filter("matched")


def add_parsed_time(
    records: DataFrame,
    reference_col: str = "modified_at",
    time_col: str = "time",
    zone: Column | None = None,
    year: int | None = None,
) -> DataFrame:
    """Parse the year-less time in `time_col`, adding `time_stamp` and its ISO 8601 string `parsed_time`.

    The year is inferred from `reference_col`, or set by `year` for backfills. `zone` is the machine's time
    zone, UTC by default. Records with an invalid date or time are kept, with nulls in both columns.
    """
    configure(records.sparkSession)
    time = F.col(time_col)
    if year is None:
        timestamp = syslog.parse_timestamp_near(time, F.col(reference_col), zone)
    else:
        timestamp = syslog.parse_timestamp_in_year(time, F.lit(year), zone)
    timestamped = records.withColumn("time_stamp", timestamp)
    return timestamped.withColumn(
        "parsed_time", F.date_format("time_stamp", ISO_SECONDS)
    )


def encode_json(records: DataFrame, columns: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Serialize `columns` into `payload` as a single-line JSON object, omitting null fields."""
    return records.withColumn(
        "payload", F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
    )


def recover_dated_lines(lines: DataFrame, tag: str = BAN_TAG) -> DataFrame:
    """Parse lines like `2024-01-02 22:41:16,849 ident[pid]: text`, which do not match the syslog format.

    Adds `time_stamp` (UTC; null if invalid), `ident`, `pid` and `message`. These lines have no host field.
    """
    dated = lines.filter(
        (F.col("tag") == tag) & F.col("line").rlike(DATED_LINE_PATTERN)
    )
    return dated.withColumns(_dated_fields()).drop("time")


def parse_unmatched_dated_lines(
    records: DataFrame, zone: Column | None = None
) -> DataFrame:
    """Parse unmatched lines in the `recover_dated_lines` format and mark them as `matched`.

    Call this after `add_parsed_time`. Their host is `source_host`, and their time is parsed in `zone`, UTC by default.
    """
    fields = _dated_fields() | {"host": F.col("source_host"), "matched": F.lit(True)}
    if zone is not None:
        fields["time_stamp"] = valid_timestamp_or_null(
            F.to_utc_timestamp(fields["time_stamp"], zone)
        )
    fields["parsed_time"] = F.date_format(fields["time_stamp"], ISO_MICROS)
    flagged = records.withColumn(
        "_is_dated", ~F.col("matched") & F.col("line").rlike(DATED_LINE_PATTERN)
    )
    merged = {
        name: F.when(F.col("_is_dated"), value).otherwise(F.col(name))
        for name, value in fields.items()
    }
    return flagged.withColumns(merged).drop("_is_dated")


def _dated_fields() -> dict[str, Column]:
    time, ident, pid, message = (
        F.regexp_extract("line", DATED_LINE_PATTERN, group) for group in range(1, 5)
    )
    timestamp = valid_timestamp_or_null(
        parse_iso_timestamp(F.translate(time, ",", "."))
    )
    return {
        "time": time,
        "time_stamp": timestamp,
        "ident": ident,
        "pid": _empty_to_null(pid),
        "message": message,
    }


def _empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
