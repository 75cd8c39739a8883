"""Convert between JSON payloads and rows of the log table.

No payload is ever dropped. One that cannot be loaded becomes an error row, which stores the payload in
`message` and the reason in `environment`. None of these transforms shuffles or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import escaping
from logweir.functions.json_values import (
    NUMBER_MARK,
    STRING_MARK,
    is_json_value,
    extract_type_tagged_values,
    may_be_non_string,
    may_exceed_limits,
    may_contain_any,
    parse_object,
    prune_to_limits,
)
from logweir.functions.text import contains_any
from logweir.functions.times import (
    ISO_MICROS,
    parse_epoch_timestamp,
    parse_iso_timestamp,
    valid_timestamp_or_null,
)
from logweir.operators.filters import filter_without_pushdown
from logweir.operators.records import encode_json
from logweir.schemas import LOADED_KEYS, LOG_COLUMNS, TEXT_COLUMNS, TEXT_KEYS, TIME_KEY
from logweir.session import configure

OK = "ok"
PARSE_ERROR = "parse_error"
TYPE_ERROR = "type_error"
MALFORMED = "malformed JSON"
NOT_AN_OBJECT = "root is not an object"
PAYLOAD_METRICS = "payloads"

# Sentinel values that identify an error row in the log table: its ident, and its host for each status.
ERROR_IDENT = "Exception"
ERROR_HOSTS = {PARSE_ERROR: "ParseException", TYPE_ERROR: "Exception"}


def decode_json(deliveries: DataFrame) -> DataFrame:
    """Parse and classify each `payload`, adding `doc`, `marked`, `status` and `error`.

    `doc` holds the fields that the loader reads, as strings, and is null unless the payload is an object. If any of
    them may not have been a JSON string, `marked` holds their type-tagged values. The status is `parse_error`
    unless the payload is exactly one strict JSON value, of any size and depth, and `type_error` if that value is
    not an object or has a text field that is neither a string nor null. `error` holds the first failure reason.
    """
    configure(deliveries.sparkSession)
    payload = F.col("payload")
    text = F.col("_text")
    doc = F.col("doc")
    parsed = _add_column_with_pushdown_barrier(
        deliveries, "doc", parse_object(payload, LOADED_KEYS)
    )
    needs_reparse = doc.isNull() & may_exceed_limits(payload)
    parsed = parsed.withColumn(
        "_text", F.when(needs_reparse, prune_to_limits(payload)).otherwise(payload)
    )
    parsed = parsed.withColumn(
        "doc", F.when(needs_reparse, parse_object(text, LOADED_KEYS)).otherwise(doc)
    )
    needs_type_check = reduce(or_, (may_be_non_string(doc[key]) for key in LOADED_KEYS))
    tagged_values = F.when(
        needs_type_check, extract_type_tagged_values(text, LOADED_KEYS)
    ).alias("marked")
    error = F.when(
        doc.isNull(), F.when(is_json_value(text), NOT_AN_OBJECT).otherwise(MALFORMED)
    ).alias("error")
    parsed = _add_column_with_pushdown_barrier(
        parsed, "_read", F.struct(doc, tagged_values, error)
    ).drop("doc", "_text")
    parsed = parsed.withColumns(
        {name: F.col(f"_read.{name}") for name in ("doc", "marked", "error")}
    ).drop("_read")
    type_errors = (
        F.when(~F.col("marked")[key].startswith(STRING_MARK), f"{key} is not a string")
        for key in TEXT_KEYS
    )
    error = F.coalesce("error", *type_errors)
    status = F.when(F.col("error").isNull(), OK).when(
        F.col("error") == MALFORMED, PARSE_ERROR
    )
    return parsed.withColumn("error", error).withColumn(
        "status", status.otherwise(TYPE_ERROR)
    )


def status_counts() -> list[Column]:
    """Return aggregate expressions that count decoded payloads, in total and by status."""
    metric_names = {
        OK: "ok_rows",
        PARSE_ERROR: "parse_errors",
        TYPE_ERROR: "type_errors",
    }
    by_status = (
        F.count_if(F.col("status") == status).alias(name)
        for status, name in metric_names.items()
    )
    return [F.count("status").alias("deliveries"), *by_status]


def observe_errors(decoded: DataFrame) -> DataFrame:
    """Report `status_counts` for each micro-batch of a stream as the observed metrics `PAYLOAD_METRICS`."""
    return decoded.observe(PAYLOAD_METRICS, *status_counts())


def coerce_timestamp(decoded: DataFrame) -> DataFrame:
    """Add `time_stamp` from the message's `parsed_time`: an ISO 8601 string or a number of epoch seconds.

    Rows with any other value are kept, with a null timestamp.
    """
    tagged_time = F.col("marked")[TIME_KEY]
    with_epoch = decoded.withColumn(
        "_number",
        F.when(tagged_time.startswith(NUMBER_MARK), F.substr(tagged_time, F.lit(2))),
    )
    timestamp = F.coalesce(
        parse_iso_timestamp(F.col(f"doc.{TIME_KEY}")),
        parse_epoch_timestamp(F.col("_number")),
    )
    timestamped = with_epoch.withColumn("time_stamp", timestamp).drop("_number")
    return timestamped.withColumn(
        "time_stamp", valid_timestamp_or_null(F.col("time_stamp"))
    )


def add_log_columns(decoded: DataFrame) -> DataFrame:
    """Add the seven log columns from the message's fields, without escaping. Other fields are not stored."""
    text_fields = {column: F.col(f"doc.{key}") for key, column in TEXT_KEYS.items()}
    return coerce_timestamp(decoded).withColumns(text_fields)


def escape_fields(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """JSON-escape text columns to match the log table's storage format."""
    return df.withColumns(
        {column: escaping.escape(F.col(column)) for column in columns}
    )


def filter_by_status(decoded: DataFrame, status: str) -> DataFrame:
    """Return the decoded or formatted rows with the given `status`."""
    return filter_without_pushdown(decoded, F.col("status") == status)


def build_parse_error_rows(decoded: DataFrame) -> DataFrame:
    """Build error rows for payloads that are not valid JSON."""
    return filter_by_status(decoded, PARSE_ERROR).withColumns(_error_row_columns())


def build_type_error_rows(decoded: DataFrame) -> DataFrame:
    """Build error rows for payloads that are valid JSON but do not match the expected schema."""
    return filter_by_status(decoded, TYPE_ERROR).withColumns(_error_row_columns())


def format_rows(
    deliveries: DataFrame, escape: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each payload into exactly one log row or error row, with `keep`, `status` and the log columns.

    `keep` lists input columns to pass through, and may include `error`. If `escape` is false, log rows hold plain text.
    """
    df = add_log_columns(decode_json(deliveries))
    df = escape_fields(df) if escape else df
    is_ok = F.col("status") == OK
    error_row = _error_row_columns()
    columns = (
        F.when(is_ok, F.col(name)).otherwise(error_row[name]).alias(name)
        for name in LOG_COLUMNS
    )
    return df.select(*keep, "status", *columns)


def extract_valid_rows(
    deliveries: DataFrame, keep: Sequence[str] = (), mentioning: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and the log columns for payloads whose status is `ok`.

    `mentioning` keeps only messages that contain one of these phrases. Most others are filtered out before parsing.
    """
    condition = F.col("status") == OK
    if mentioning:
        deliveries = deliveries.filter(may_contain_any(F.col("payload"), mentioning))
        condition &= contains_any(F.col("doc.message"), mentioning)
    decoded = filter_without_pushdown(decode_json(deliveries), condition)
    return escape_fields(add_log_columns(decoded)).select(*keep, *LOG_COLUMNS)


def is_error_row() -> Column:
    """Return whether a stored row is an error row; never null. A real host may also be named `Exception`."""
    has_error_sentinels = (F.col("ident") == ERROR_IDENT) & F.col("host").isin(
        *ERROR_HOSTS.values()
    )
    return (
        F.col("time_stamp").isNull()
        & F.col("ident").isNotNull()
        & F.col("host").isNotNull()
        & has_error_sentinels
    )


def restore_messages(log_rows: DataFrame) -> DataFrame:
    """Rebuild the `payload`s that would load as the given stored log rows, skipping error rows."""
    text_fields = (
        escaping.unescape(F.col(column)).alias(key) for key, column in TEXT_KEYS.items()
    )
    time = F.date_format("time_stamp", ISO_MICROS).alias(TIME_KEY)
    return encode_json(
        log_rows.filter(~is_error_row()).select(time, *text_fields), LOADED_KEYS
    ).select("payload")


def _add_column_with_pushdown_barrier(
    df: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add a column through a generator, so the optimizer does not inline its expression into downstream filters."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def _error_row_columns() -> dict[str, Column]:
    is_malformed = F.col("status") == PARSE_ERROR
    return {
        "time_stamp": F.lit(None).cast("timestamp"),
        "time_original": F.lit(None).cast("string"),
        "host": F.when(is_malformed, ERROR_HOSTS[PARSE_ERROR]).otherwise(
            ERROR_HOSTS[TYPE_ERROR]
        ),
        "ident": F.lit(ERROR_IDENT),
        "environment": F.col("error"),
        "role": F.lit(None).cast("string"),
        "message": F.col("payload"),
    }
