"""Pure Python reference implementations of the row-level logic, used to verify the Spark expressions."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal

EPOCH = datetime(1970, 1, 1)
TEXT_KEYS = ("time", "host", "ident", "environment", "role", "message")

_SYSLOG_PATTERN = re.compile(
    r"([A-Z][a-z]{2} +\d{1,2} \d\d:\d\d:\d\d) ([^ ]+) (?:([A-Za-z0-9_/.-]+)(?:\[(\d+)\])?: *)?(.*)",
    re.S | re.A,
)
_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.A,
)


def escape(text: str | None) -> str | None:
    def escape_char(char: str) -> str:
        if char in '\\"\b\f\n\r\t':
            return json.dumps(char)[1:-1]
        if char < " " or "\x7f" <= char <= "\x9f" or "\u2000" <= char <= "\u20ff":
            return f"\\u{ord(char):04X}"
        return "\\/" if char == "/" else char

    return None if text is None else "".join(map(escape_char, text))


def parse_event_time(value: object) -> datetime | None:
    try:
        if isinstance(value, Decimal) and abs(value) < 10**12:
            return EPOCH + timedelta(microseconds=int(value.scaleb(6)))
        if isinstance(value, str) and _ISO_TIMESTAMP_PATTERN.fullmatch(value):
            parsed = datetime.fromisoformat(value)
            if parsed.tzinfo is None:
                return parsed
            if abs(parsed.utcoffset()) <= timedelta(hours=18):
                return parsed.astimezone(timezone.utc).replace(tzinfo=None)
    except (ValueError, ArithmeticError):
        pass
    return None


def log_row(payload: str | None) -> tuple:
    """Parse a payload into its status and the seven log columns."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def build_error_row(status: str, host: str, reason: str) -> tuple:
        return status, None, None, host, "Exception", reason, None, payload

    try:
        doc = json.loads(
            payload or "",
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return build_error_row("parse_error", "ParseException", "malformed JSON")
    if not isinstance(doc, dict):
        return build_error_row("type_error", "Exception", "root is not an object")
    for key in TEXT_KEYS:
        if not isinstance(doc.get(key), str | None):
            return build_error_row("type_error", "Exception", f"{key} is not a string")
    return (
        "ok",
        parse_event_time(doc.get("parsed_time")),
        *(escape(doc.get(key)) for key in TEXT_KEYS),
    )


def decode_file_lines(path: str, content: bytes | None) -> list[str] | None:
    """Return the lines of a copied log file, or None if it is unreadable."""
    if content is None or (path.endswith(".gz") and not content):
        return None
    try:
        data = gzip.decompress(content) if path.endswith(".gz") else content
    except (EOFError, OSError, zlib.error):
        return None
    *lines, last_line = (
        data.decode("utf-8", "replace").removeprefix("\ufeff").split("\n")
    )
    return lines + [last_line] if last_line else lines


def parse_syslog_time(text: str, reference_time: datetime) -> datetime | None:
    candidates = []
    for year in (reference_time.year - 1, reference_time.year, reference_time.year + 1):
        try:
            candidates.append(datetime.strptime(f"{year} {text}", "%Y %b %d %H:%M:%S"))
        except ValueError:
            continue
    return max(
        (
            timestamp
            for timestamp in candidates
            if timestamp <= reference_time + timedelta(days=1)
        ),
        default=None,
    )


def build_expected_log_rows(
    lines: list[str],
    machine: str,
    reference_time: datetime,
    machines: Mapping[str, tuple],
) -> Iterator[tuple]:
    """Yield the expected log rows for a machine's lines. `machines` maps names to `(host, environment, role)`."""
    configured_host, environment, role = machines.get(machine, (None, None, None))
    for match in filter(None, map(_SYSLOG_PATTERN.fullmatch, lines)):
        time, host, ident, _, message = match.groups()
        text_fields = (
            time,
            host if configured_host is None else configured_host,
            ident,
            environment,
            role,
            message,
        )
        yield parse_syslog_time(time, reference_time), *map(escape, text_fields)
