"""Plans for each stage of the loader's payload processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.analysis import delivery
from logweir.operators import rows, sharding
from logweir.schemas import LOG_COLUMNS, TEXT_COLUMNS, TEXT_KEYS
from logweir.sources.tables import read_table

LOG_COLUMNS_SQL = ", ".join(LOG_COLUMNS)

DELIVERIES_SQL = """
SELECT * REPLACE (published_at AT TIME ZONE 'UTC' AS published_at,
                  received_at AT TIME ZONE 'UTC' AS received_at)
FROM topic_messages
"""


def escaped_sql(text: str) -> str:
    """Build SQL that escapes the expression `text` character by character."""
    return rf"""array_to_string(list_transform(regexp_extract_all({text}, '(?s).'), lambda c: CASE
        WHEN c IN ('\', '"', '/') THEN '\' || c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
        WHEN unicode(c) < 32 OR unicode(c) BETWEEN 127 AND 159 OR unicode(c) BETWEEN 8192 AND 8447
            THEN printf('\u%04X', unicode(c))
        ELSE c END), '')"""


def decoded_sql(payloads_sql: str) -> str:
    """Build SQL that adds `status`, `error` and the unescaped log columns to `payloads_sql`.

    DuckDB accepts trailing commas and NaN, so a regex rejects them outside string literals. `keys`, `types` and
    `texts` are reversed so that lookups return the last occurrence of a duplicate key.
    """
    type_error_cases = " ".join(
        f"WHEN types[list_position(keys, '{key}')] NOT IN ('VARCHAR', 'NULL') THEN '{key} is not a string'"
        for key in TEXT_KEYS
    )
    text_exprs = ", ".join(
        f"texts[list_position(keys, '{key}')] AS {column}"
        for key, column in TEXT_KEYS.items()
    )
    return rf"""
    WITH checked AS (
        SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf'
        ) THEN payload END AS doc
        FROM ({payloads_sql})
    ), opened AS (
        SELECT *, list_reverse(json_keys(doc)) AS keys, list_reverse(json_type(doc, '$.*')) AS types,
               list_reverse(json_extract_string(doc, '$.*')) AS texts
        FROM checked
    ), judged AS (
        SELECT *, {text_exprs},
               CASE WHEN doc IS NULL THEN 'malformed JSON'
                    WHEN json_type(doc) <> 'OBJECT' THEN 'root is not an object' {type_error_cases} END AS error,
               types[list_position(keys, 'parsed_time')] AS time_type,
               texts[list_position(keys, 'parsed_time')] AS time_text,
               regexp_extract(time_text, '^(\d{{4}}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
                   || '(?:(\.\d{{1,6}})\d*)?(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?$',
                   ['day', 'clock', 'fraction', 'sign', 'shift']) AS iso
        FROM opened
    ), timed AS (
        SELECT *, CASE
            WHEN time_type = 'VARCHAR' THEN
                try_cast(trim(concat(iso.day, ' ', iso.clock, iso.fraction)) AS TIMESTAMP)
                - coalesce(try_cast(iso.sign || iso.shift || ':00' AS INTERVAL),
                           try_cast(iso.shift || ':00' AS INTERVAL), INTERVAL 0 HOUR)
            WHEN time_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try(make_timestamp(
                trunc(try_cast(time_text AS DECIMAL(30, 17)) * 1000000)::BIGINT))
            END AS instant
        FROM judged
    )
    SELECT *, CASE WHEN year(instant) BETWEEN 1 AND 9999 THEN instant END AS time_stamp,
           CASE WHEN doc IS NULL THEN 'parse_error' WHEN error IS NULL THEN 'ok' ELSE 'type_error' END AS status
    FROM timed
    """


def formatted_sql(payloads_sql: str) -> str:
    """Build SQL that adds `status` and the log or error row columns to `payloads_sql`."""
    error_exprs = {
        "host": "CASE status WHEN 'parse_error' THEN 'ParseException' ELSE 'Exception' END",
        "ident": "'Exception'",
        "environment": "error",
        "message": "payload",
    }
    text_exprs = ", ".join(
        f"CASE status WHEN 'ok' THEN {escaped_sql(column)} ELSE {error_exprs.get(column, 'NULL')} END AS {column}"
        for column in TEXT_COLUMNS
    )
    # OFFSET 0 prevents DuckDB from inlining these expressions into the filters of outer queries.
    return f"""
    SELECT * REPLACE (CASE status WHEN 'ok' THEN time_stamp END AS time_stamp, {text_exprs})
    FROM ({decoded_sql(payloads_sql)}) OFFSET 0
    """


DECODED_SQL = decoded_sql(DELIVERIES_SQL)
FORMATTED_SQL = formatted_sql(DELIVERIES_SQL)


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _read_valid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.filter_by_status(
        rows.decode_json(_read_deliveries(spark, data_dir)), rows.OK
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation status and error reason, if any."""
    return rows.decode_json(_read_deliveries(spark, data_dir)).select(
        "delivery_id", "status", "error"
    )


PAYLOAD_STATUS_SQL = f"SELECT delivery_id, status, error FROM ({DECODED_SQL})"


def project_log_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven log columns from each valid payload, before escaping."""
    return rows.add_log_columns(_read_valid_payloads(spark, data_dir)).select(
        "delivery_id", *LOG_COLUMNS
    )


PLAIN_ROWS_SQL = (
    f"SELECT delivery_id, {LOG_COLUMNS_SQL} FROM ({DECODED_SQL}) WHERE status = 'ok'"
)


def escape_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns of each valid payload, escaped for storage."""
    return rows.escape_fields(project_log_row(spark, data_dir)).drop("time_stamp")


ESCAPED_TEXTS_SQL = f"SELECT delivery_id, {', '.join(TEXT_COLUMNS)} FROM ({FORMATTED_SQL}) WHERE status = 'ok'"


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each valid payload, or null if it cannot be parsed."""
    return rows.coerce_timestamp(_read_valid_payloads(spark, data_dir)).select(
        "delivery_id", "time_stamp"
    )


EVENT_TIMES_SQL = (
    f"SELECT delivery_id, time_stamp FROM ({DECODED_SQL}) WHERE status = 'ok'"
)


def parse_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an error row for each malformed JSON payload."""
    decoded = rows.decode_json(_read_deliveries(spark, data_dir))
    return rows.build_parse_error_rows(decoded).select("delivery_id", *LOG_COLUMNS)


PARSE_ERROR_ROWS_SQL = f"SELECT delivery_id, {LOG_COLUMNS_SQL} FROM ({FORMATTED_SQL}) WHERE status = 'parse_error'"


def type_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an error row for each payload that is valid JSON but does not match the expected schema."""
    decoded = rows.decode_json(_read_deliveries(spark, data_dir))
    return rows.build_type_error_rows(decoded).select("delivery_id", *LOG_COLUMNS)


TYPE_ERROR_ROWS_SQL = f"SELECT delivery_id, {LOG_COLUMNS_SQL} FROM ({FORMATTED_SQL}) WHERE status = 'type_error'"


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery to a single log or error row with its status."""
    return rows.format_rows(_read_deliveries(spark, data_dir), keep=["delivery_id"])


LOG_ROWS_SQL = f"SELECT delivery_id, status, {LOG_COLUMNS_SQL} FROM ({FORMATTED_SQL})"


def assign_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to calendar-day windows by arrival time and by event time."""
    formatted = rows.format_rows(
        _read_deliveries(spark, data_dir), keep=["delivery_id", "received_at"]
    )
    windowed = sharding.assign_day_window(
        sharding.assign_day_window(formatted), "time_stamp", "event_window"
    )
    return windowed.select(
        "delivery_id", "window_start", "window_end", "event_window_start"
    )


DAY_WINDOWS_SQL = f"""
SELECT delivery_id, received_at::DATE::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end,
       time_stamp::DATE::TIMESTAMP AS event_window_start
FROM ({FORMATTED_SQL})
"""


def shard_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily shard and table name for each delivery."""
    return sharding.add_shard_name(_read_deliveries(spark, data_dir)).select(
        "delivery_id", "shard", "table_name"
    )


SHARD_NAMES_SQL = f"""
SELECT delivery_id, strftime(received_at, '%Y%m%d') AS shard, 'daily_' || shard AS table_name
FROM ({DELIVERIES_SQL})
"""


def stamp_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive `received_at` and the shard from the publish time, which keeps redeliveries in the same shard."""
    timestamped = sharding.add_received_at(
        _read_deliveries(spark, data_dir), clock=F.col("published_at")
    )
    return sharding.add_shard_name(timestamped).select(
        "delivery_id", "received_at", "table_name"
    )


ARRIVALS_BY_TOPIC_CLOCK_SQL = f"""
SELECT delivery_id, published_at AS received_at, strftime(published_at, 'daily_%Y%m%d') AS table_name
FROM ({DELIVERIES_SQL})
"""


def shard_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows and rejected payloads by daily shard and service."""
    return delivery.shard_status_counts(_read_deliveries(spark, data_dir))


SHARD_STATUS_COUNTS_SQL = f"""
SELECT strftime(received_at, 'daily_%Y%m%d') AS table_name, ident, status, count(*) AS row_count
FROM ({FORMATTED_SQL}) GROUP BY ALL
"""


def bad_payloads_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid payloads by host and error reason."""
    return delivery.bad_payloads_by_host(_read_deliveries(spark, data_dir))


BAD_PAYLOADS_BY_HOST_SQL = f"""
SELECT regexp_extract_all(replace(payload, chr(39), '"'), '"host" *: *"([^"]*)"', 1)[1] AS host, error,
       count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM ({DECODED_SQL}) WHERE status <> 'ok' GROUP BY ALL
"""


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types, including when each was seen and whether the loader uses it."""
    return delivery.payload_key_profile(_read_deliveries(spark, data_dir))


PAYLOAD_KEY_PROFILE_SQL = f"""
WITH entries AS (SELECT received_at, keys, types, unnest(list_distinct(keys)) AS key_name FROM ({DECODED_SQL}))
SELECT key_name,
       CASE types[list_position(keys, key_name)] WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       key_name IN ('parsed_time', 'time', 'host', 'ident', 'environment', 'role', 'message') AS loaded
FROM entries GROUP BY ALL
"""
