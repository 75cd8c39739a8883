"""Schemas for topic messages, the log table and the fleet's input tables."""

# Keys of a published message.
MESSAGE_KEYS = (
    "time",
    "host",
    "ident",
    "pid",
    "message",
    "parsed_time",
    "environment",
    "role",
)

# Mapping from message keys to the log table's string columns, in validation order.
TEXT_KEYS = {
    "time": "time_original",
    "host": "host",
    "ident": "ident",
    "environment": "environment",
    "role": "role",
    "message": "message",
}
TIME_KEY = "parsed_time"
LOADED_KEYS = (TIME_KEY, *TEXT_KEYS)

# Columns of the log table.
TEXT_COLUMNS = tuple(TEXT_KEYS.values())
LOG_COLUMNS = ("time_stamp", *TEXT_COLUMNS)
LOG_ROW_SCHEMA = "time_stamp TIMESTAMP, " + ", ".join(
    f"{name} STRING" for name in TEXT_COLUMNS
)

# Fields that are configured per machine and added to each of its records.
MACHINE_FIELDS = ("host", "environment", "role")
_MACHINE_VALUES_SCHEMA = (
    "host STRING, environment STRING, role STRING, time_zone STRING"
)

INPUT_TABLE_SCHEMAS = {
    "log_lines": (
        "line_id BIGINT, segment_id BIGINT, byte_offset BIGINT, source_host STRING, tag STRING, "
        "line STRING, modified_at TIMESTAMP"
    ),
    "read_positions": "segment_id BIGINT, read_bytes BIGINT, saved_at TIMESTAMP",
    "log_files": (
        "file_id BIGINT, source_host STRING, file_path STRING, modified_at TIMESTAMP, content BINARY"
    ),
    "machines": f"source_host STRING, {_MACHINE_VALUES_SCHEMA}",
    "machine_changes": (
        f"change_id BIGINT, source_host STRING, changed_at TIMESTAMP, retired BOOLEAN, {_MACHINE_VALUES_SCHEMA}"
    ),
    "route_rules": "rule_id BIGINT, rule_set STRING, tag_pattern STRING, route STRING",
    "topic_messages": (
        "delivery_id BIGINT, message_id BIGINT, published_at TIMESTAMP, received_at TIMESTAMP, payload STRING"
    ),
    "log_history": f"shard STRING, {LOG_ROW_SCHEMA}",
    "service_history": f"shard STRING, {LOG_ROW_SCHEMA}",
}
