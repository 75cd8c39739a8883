"""Small input tables covering many edge cases: nulls, duplicates, ties, hot keys and boundary values.

All hosts, accounts, addresses and malformed text in this file are synthetic test data.
"""

from __future__ import annotations

import gzip
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logweir.functions.tags import SYSTEM_LOGS, SYSTEM_TAGS
from logweir.schemas import INPUT_TABLE_SCHEMAS
from tests import by_hand

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
BASE_TIME = datetime(2024, 1, 1)

EXTREME_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23),
    datetime(9999, 12, 30),
]
MACHINE_NAMES = ["hub", "hub", "hub", "a", "A", "a ", "b/c", "é+%2F", "_d", "unlisted"]
HOSTS = ["hub", "hub", "hub", "a", "b", "c", "😀", "\uff21", "Exception", "", None]
SOURCES = ["192.0.2.1"] * 4 + ["2001:db8::1", "hub", "a", "b", "c", "😀", "\uff21"]
TEXTS = [
    "",
    "ERROR disk full",
    "ERROR disk full",
    "error disk 7 full",
    "Upstream TIMEOUT  after 3s",
    "tımeout with a dotless i",
    "Out Of Memory",
    'say "hi" to C:\\new\\u0041 /var/log',
    "bell\x07 del\x7f next\x85 dash\u2014 line\u2028 euro€ é日本😀 \x00\b\f\r\t",
    "5",
    "true",
    '{"a":[1]}',
    "[1]",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "\n",
    "{}",
    ' \r\n{"host":"a"}\t\n',
    '\ufeff{"host":"a"}',
    '{"host":"a"',
    '{"host":"a",}',
    "{'host':'a'}",
    '{"host":"a"} x',
    '{"host":"a"}{"host":"b"}',
    '{"host":"a"},{"host":"b"}',
    '{"host":"a"}],"x":[1',
    '{"host":"a\tb"}',
    '{"host":"a\\qb"}',
    '{"pid":NaN}',
    '{"pid":01}',
    '[{"host":"a"}]',
    "null",
    "42",
    '"text"',
    '{"HOST":"a","host":null}',
    '{"host":5,"host":"b"}',
    '{"host":"b","host":5}',
    '{"host":[],"host":null}',
    '{"h\\u006fst":"\\u0041\\/\\ud83d\\ude00"}',
    '{"host":"Exception","ident":"Exception"}',
    '{"role":true,"time":-5}',
    '{"role":false,"message":"a/b","parsed_time":"2024-01-01"}',
    '{"host":999999999999999999}',
    '{"host":1000000000000000000}',
    '{"host":1.0}',
    '{"host":1e2}',
    '{"host":1e999}',
    '{"message":{"a":1}}',
    '{"":1,"a.b":null,"agent":{"host":5},"labels":[1,"x"]}',
]
EDGE_CASE_TIMESTAMPS = [
    "2024-01-01",
    "2024-01-01 00:00:00",
    "2024-01-01T12:59:59.9999999+13:00",
    "2023-12-31T18:30:00.5-05:30",
    "2024-01-01T00:00:00+18:00",
    "2024-01-01T00:00:00+18:01",
    "2024-01-01T00:00:60Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:00Z",
    "2024-01-01T00:00:00Z\n",
    "2023-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31T23:59:59.999999Z",
    "1969-12-31T23:59:59.25Z",
    "9999-12-31T23:59:59-01:00",
    "14:02:11",
    "2016",
    "1704067200",
    1704067200,
    1704067200.5,
    -1.5,
    1704067200000,
    True,
    None,
    {},
]
EDGE_CASE_LINES = [
    "",
    " ",
    "\tat frame one",
    "    at frame two",
    "Jan  1 00:00:00 hub",
    "Jan  1 00:00:00 hub ",
    "Jan  1 00:00:00  hub a: b",
    "Jan 01 00:00:00 hub app:",
    "Jan   1 00:00:00 hub app[x]: not a pid\r",
    "Feb 29 01:00:00 hub app[1]:no space",
    "Feb 30 01:00:00 hub app: impossible day",
    "Foo  1 01:00:00 hub app: unknown month",
    "Jan  0 01:00:00 hub app: day zero",
    "Jan  1 24:00:00 hub app: hour 24",
    "Dec 31 23:59:60 hub app: leap second",
    "Jan  2 00:00:00 hub app: exactly a day ahead",
    "Jan  2 00:00:01 hub app: over a day ahead",
    "Mar 26 02:30:00 hub app: skipped in Berlin",
    "Oct 29 02:30:00 hub app: twice in Berlin",
    "Jan  1 00:00:00 hub last message repeated 3 times",
    "Jan  1 00:00:00 hub last message repeated 999999999 times",
    "Jan  1 00:00:00 hub last message repeated 1000000000 times",
    "Jan  1 00:00:00 hub last message repeated 2 times\r",
    "Jan  1 00:00:00 hub app: last message repeated 2 times",
    "2024-01-01 00:00:00,123 fail2ban.actions  [7]: NOTICE [sshd] Ban 192.0.2.1\u2028",
    "2024-02-30 00:00:00,123 fail2ban.actions:",
]


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "log_lines": _generate_log_lines(rng),
        "read_positions": [
            (
                rng.randrange(14),
                rng.choice([None, 0, 1, 300_000, 900_000]),
                _moment(rng, [0, 1]),
            )
            for _ in range(30)
        ],
        "log_files": _generate_log_files(rng),
        "machines": [
            ("hub", "hub.example", "live", "proxy", "Europe/Berlin"),
            ("a", None, "test/eu", None, None),
            ("A", "a", None, "db\u2014x", "+01:00"),
            ("b/c", "pool", "live ", "web", "Pacific/Auckland"),
            ("é+%2F", "pool", "Live", "web", "europe/berlin"),
            ("silent", "silent.example", "live", "web", "UTC"),
        ],
        "machine_changes": _generate_machine_changes(rng),
        "route_rules": [
            (9, "teams", "system.*", "plätform/core =1+%"),
            (2, "teams", "system.auth", "unrouted"),
            (5, "teams", "app.c++.*", ""),
            (3, "teams", "enrich**", "007"),
            (7, "storage", "***", "all"),
            (1, "storage", "s*m.k*", "kernel"),
            (4, "paging", "*", "plain"),
        ],
        "topic_messages": _generate_topic_messages(rng),
        "log_history": _generate_log_history(rng),
    }


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each input table as a directory of two Parquet files. Tables missing from `tables` are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        for part in (0, 1):
            write_file(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::2],
            )
    return str(output_dir)


def write_file(path: Path, table: str, rows: Sequence[tuple]) -> None:
    fields = (field.split() for field in INPUT_TABLE_SCHEMAS[table].split(","))
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _moment(rng: random.Random, day_offsets: Sequence[int] = (0,)) -> datetime:
    """Return a timestamp on or just off a 150-second grid around midnight, so gaps hit every threshold exactly."""
    jitter_us = rng.choice([0, 0, 0, 0, 1, -1, 1_000_000])
    return BASE_TIME + timedelta(
        days=rng.choice(day_offsets),
        seconds=150 * rng.randint(-30, 30),
        microseconds=jitter_us,
    )


def _generate_event(rng: random.Random) -> tuple[str | None, str]:
    """Return a random `(ident, message)` pair."""
    choice = rng.choice
    source = choice(SOURCES)
    user = choice(["root", "root", "invalid", "gäst"])
    failed_login = f"Failed password for {choice(['', 'invalid user ', 'two words '])}{user} from {source} port 22"
    uptime = f"[{choice(['', '   '])}{choice([0, 5, 5, 9_999_999_999, 10_000_000_000])}.00000{choice('01')}]"
    probe = f"{choice(['SRC=', 'XSRC=x', ''])} SRC={source} {choice(['DPT=123456', 'DPT=2x', ''])} DPT=0{choice(range(9))}"
    sudo_denial = choice(["", "command not allowed ; "])
    return choice(
        [("sshd", failed_login)] * 7
        + [("kernel", f"{uptime} fw-drop {probe}")] * 3
        + [("init", f"service web exited with status {choice(['1', '010', '00'])}")] * 2
        + [
            (
                "fail2ban.actions",
                f"NOTICE [{choice(['sshd', 'a]b'])}] {choice(['Ban', 'Unban'])} {source}",
            )
        ]
        * 2
        + [
            (
                "sshd",
                f"pam_unix(sshd:session): session {choice(['opened', 'closed'])} for user {user}",
            )
        ]
        * 3
        + [("sshd", f"Accepted publickey for {user} from {source} port 22 ssh2")] * 2
        + [
            (
                "kernel",
                f"{uptime} Out of memory: Killed process 1 ({choice(['', 'a (b', 'web'])}) now",
            )
        ]
        + [
            (
                "sudo",
                f"{user} : {sudo_denial}TTY=pts/0 ; USER=root ; COMMAND=/bin/sh -c x ; USER=y ; COMMAND=z",
            )
        ]
        + [(choice(["app", "app", "a/b", None]), choice(TEXTS))] * 6
    )


def _generate_syslog_line(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_LINES)
    (ident, message), timestamp = _generate_event(rng), _moment(rng)
    program = f"{ident}{rng.choice(['', '[1]', '[1]', '[01]'])}: " if ident else ""
    return f"{timestamp:%b} {timestamp.day:2} {timestamp:%H:%M:%S} {rng.choice(['hub', 'a'])} {program}{message}"


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    tags = [
        *SYSTEM_TAGS * 4,
        "ship",
        "ship.x",
        "enrich",
        "enrich.x",
        "System.Auth",
        "app.c++.x",
        "app.cc.x",
        "",
    ]
    rows = []
    for position, line_id in enumerate(rng.sample(range(-200_000, 200_000), 2500)):
        segment = rng.choice([0, 0, 0, rng.randrange(1, 12), rng.randrange(12, 200)])
        machine_and_tag = rng.choice(MACHINE_NAMES), rng.choice(tags)
        rows.append(
            (
                line_id,
                segment,
                position // 3 * 300_000,
                *machine_and_tag,
                _generate_syslog_line(rng),
                BASE_TIME,
            )
        )
    return rng.sample(rows, len(rows))


def _generate_log_files(rng: random.Random) -> list[tuple]:
    def generate_text() -> bytes:
        body = (
            rng.choice(["\n", "\n", "\r\n"])
            .join(_generate_syslog_line(rng) for _ in range(rng.randrange(6)))
            .encode()
        )
        suffix = rng.choice([b"", b"\n", b"\n\n", b" \xff\xed\xa0\x80 \xe2\x82"])
        return rng.choice([b"", b"", b"\xef\xbb\xbf"]) + body + suffix

    def generate_gzip() -> bytes:
        valid = gzip.compress(generate_text())
        corrupt_variants = [
            valid[:-3],
            valid[:12],
            valid[:-8] + b"\1" * 8,
            valid + b"junk",
            b"",
            b"plain text\n",
        ]
        return rng.choice(
            [valid] * 5 + [valid + gzip.compress(generate_text())] + corrupt_variants
        )

    paths = [
        *list(SYSTEM_LOGS) * 3,
        "/var/log/Auth.log",
        "/var/log/kern_log",
        "/var/log/../log/syslog",
    ]
    rows = []
    for file_id in range(-5, 150):
        path = rng.choice(paths) + rng.choice(
            ["", "", "", ".1", ".12.gz", ".2.gz", ".gz", ".bak", "/nested"]
        )
        content = (
            None
            if rng.random() < 0.1
            else generate_gzip() if path.endswith(".gz") else generate_text()
        )
        rows.append(
            (
                file_id,
                rng.choice([*MACHINE_NAMES, "", "x@1@*:y"]),
                path,
                _moment(rng),
                content,
            )
        )
    return rows


def _generate_machine_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(40):
        machine = rng.choice(MACHINE_NAMES)
        changed_at = BASE_TIME + timedelta(minutes=25 * rng.randint(-2, 2))
        values = (rng.choice([None, f"value{change_id}"]) for _ in range(4))
        rows.append((change_id, machine, changed_at, rng.random() < 0.3, *values))
    return rows + rows[:10]


def _generate_topic_messages(rng: random.Random) -> list[tuple]:
    payloads = EDGE_CASE_PAYLOADS * 2 + [
        json.dumps({"host": "a", "parsed_time": time}) for time in EDGE_CASE_TIMESTAMPS
    ]
    for _ in range(1200):
        ident, message = _generate_event(rng)
        fields = {
            "host": rng.choice(HOSTS),
            "ident": ident,
            "role": rng.choice(["a/b", None]),
            "message": message,
        }
        fields["parsed_time"] = rng.choice(
            [_moment(rng, [0, 0, 0, -32]).isoformat()] * 9 + [None]
        )
        payloads.append(
            json.dumps(
                fields,
                ensure_ascii=rng.random() < 0.5,
                indent=rng.choice([None] * 9 + [1]),
            )
        )
    messages = [(index // 2 - 50, payload) for index, payload in enumerate(payloads)]
    messages += rng.choices(messages, k=150) + [messages[0]] * 3
    return [
        (
            delivery_id,
            message_id,
            BASE_TIME + timedelta(hours=6 * rng.randrange(400)),
            _moment(rng),
            payload,
        )
        for delivery_id, (message_id, payload) in enumerate(
            rng.sample(messages, len(messages))
        )
    ] + [
        (
            -1,
            -99,
            BASE_TIME,
            BASE_TIME + timedelta(hours=13, minutes=15),
            "the latest delivery is a bad one",
        )
    ]


def _generate_log_history(rng: random.Random) -> list[tuple]:
    shards = [
        "20231207",
        "20231208",
        "20231218",
        "20231219",
        "20231221",
        "20231222",
        "20231231",
        "20240101",
    ]
    rows = [
        (rng.choice(shards), *by_hand.log_row(payload)[1:])
        for payload in EDGE_CASE_PAYLOADS
    ]
    for _ in range(2500):
        ident, message = map(by_hand.escape, _generate_event(rng))
        timestamp = rng.choice(
            [_moment(rng)] * 16
            + [_moment(rng, [-8, -17, 2]), rng.choice(EXTREME_TIMESTAMPS), None]
        )
        if rng.random() < 0.05:
            message = rng.choice(
                [
                    None,
                    "\\",
                    "\\\\n",
                    "\\u000A\\u0041\\u20ac\\u20AC\\x",
                    "raw\nline/feed",
                ]
            )
        env_and_role = rng.choice([None, "live"]), rng.choice(
            [None, "web", "web", "db"]
        )
        rows.append(
            (
                rng.choice(shards),
                timestamp,
                None,
                rng.choice([*HOSTS, "A", "b\\/c"]),
                ident,
                *env_and_role,
                message,
            )
        )
    for action in ["Failed password"] * 60 + ["Accepted password"] * 30:
        message = f"{action} for root from 192.0.2.9 port 22 ssh2"
        rows.append(
            (
                rng.choice(shards),
                _moment(rng),
                None,
                "c",
                "sshd",
                "live",
                "web",
                message,
            )
        )
    rows += rng.choices(rows, k=200)
    for _ in range(400):
        timestamp = rng.choice([_moment(rng)] * 3 + [None])
        environment = rng.choice([None, "live"])
        rows.append(
            (
                rng.choice(shards),
                timestamp,
                None,
                "hub",
                "webd",
                environment,
                "web",
                by_hand.escape(_generate_request(rng)),
            )
        )
    return rows


def _generate_request(rng: random.Random) -> str:
    choice = rng.choice
    path = choice(
        ["/", "/?q=a/b", "/shop", "/shop/cart?x", "/shop?y", "/é\t\\", "//", "shop"]
    )
    status_and_size = f"{choice([200, 399, 400, 499, 500, 599, 600, 42])} {choice([0, '007', 9_999_999_999, 10_000_000_000])}"
    return f'{choice(SOURCES)} "{choice(["GET", "GET", "get"])} {path} HTTP/1.1" {status_and_size} {choice(range(300))}ms more'
