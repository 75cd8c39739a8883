"""Tests for log file ingestion and backfills of multiline records and missing rows. All input is synthetic."""

from __future__ import annotations

import gzip
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F

from logweir.folders import HadoopPath
from logweir.functions.tags import SYSTEM_LOGS
from logweir.maintenance import backfill
from logweir.operators.comparison import find_mismatched_partitions, find_missing_rows
from logweir.plans import loading, maintenance
from logweir.schemas import INPUT_TABLE_SCHEMAS
from logweir.sources import rotated_files
from logweir.sources.tables import read_table
from tests import awkward, by_hand
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import crash_after

ZONES = available_timezones()
SYSLOG_PATTERN = re.compile(
    r"([A-Z][a-z]{2} +\d{1,2} \d\d:\d\d:\d\d) ([^ \n]+) (?:([\w/.-]+)(?:\[\d+\])?: *)?(.*)",
    re.S | re.A,
)
DATED_LOG_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([\w/.-]+) *(?:\[\d+\])?: *(.*)",
    re.S | re.A,
)


def merge_multiline_records(lines):
    """Merge continuation lines in `log_lines` rows and return `[text, machine, modified_at]` for each record."""
    records, last_segment = [], None
    for _, segment, _, machine, _, line, modified_at in sorted(
        lines, key=lambda row: (row[1], row[2], row[0])
    ):
        if segment == last_segment and line.startswith((" ", "\t")):
            records[-1][0] += f"\n{line}"
        else:
            records.append([line, machine, modified_at])
        last_segment = segment
    return records


def parse_to_utc(text, pattern, zone):
    try:
        local = datetime.strptime(text, pattern)
    except ValueError:
        return None
    return (
        local.replace(tzinfo=ZoneInfo(zone))
        .astimezone(timezone.utc)
        .replace(tzinfo=None)
        if zone in ZONES
        else None
    )


def parse_record(text, machine, modified_at, zone):
    """Parse a record's text into `(time_stamp, time, host, ident, message)`."""
    line = re.sub("^<[0-9]{1,3}>", "", text)
    if match := SYSLOG_PATTERN.fullmatch(line):
        years = range(modified_at.year - 1, modified_at.year + 2)
        candidates = filter(
            None,
            (
                parse_to_utc(f"{year} {match[1]}", "%Y %b %d %H:%M:%S", zone)
                for year in years
            ),
        )
        return (
            max(
                (ts for ts in candidates if ts <= modified_at + timedelta(days=1)),
                default=None,
            ),
            *match.groups(),
        )
    if match := DATED_LOG_PATTERN.fullmatch(line):
        return (
            parse_to_utc(match[1], "%Y-%m-%d %H:%M:%S,%f", zone),
            match[1],
            machine,
            match[2],
            match[3],
        )
    return None, None, machine, None, text


def test_multiline_backfill_matches_sequential_reference(spark, data_dir):
    table_names = ("log_lines", "machines", "machine_changes")
    lines, machines, changes = (
        collect_rows(read_table(spark, data_dir, name)) for name in table_names
    )
    zones = {name: zone for name, *_, zone in machines if zone is not None}
    null_attrs = (None, None, None)
    versions = defaultdict(lambda: [(datetime.min, null_attrs)])
    for name, *attrs, _ in machines:
        versions[name].append((datetime.min, attrs))
    for _, name, changed_at, retired, *attrs, _ in sorted(
        changes, key=lambda change: (change[2], change[0])
    ):
        versions[name].append((changed_at, null_attrs if retired else attrs))

    expected = []
    for text, machine, modified_at in merge_multiline_records(lines):
        ts, time, parsed_host, ident, message = parse_record(
            text, machine, modified_at, zones.get(machine, "UTC")
        )
        host, environment, role = [
            attrs
            for start_ts, attrs in versions[machine]
            if start_ts <= (ts or modified_at)
        ][-1]
        text_fields = (
            time,
            parsed_host if host is None else host,
            ident,
            environment,
            role,
            message,
        )
        expected.append(
            (f"{ts or modified_at:%Y%m%d}", ts, *map(by_hand.escape, text_fields))
        )
    assert_rows_equal(maintenance.backfill_whole_records(spark, data_dir), expected)


def test_ingests_all_lines_of_valid_system_logs_in_order(spark, data_dir):
    expected = [
        (file_id, machine, tag, line, modified_at)
        for file_id, machine, path, modified_at, content in sorted(
            collect_rows(read_table(spark, data_dir, "log_files"))
        )
        for log_path, tag in SYSTEM_LOGS.items()
        if re.fullmatch(re.escape(log_path) + r"(\.[0-9]+(\.gz)?)?", path)
        for line in by_hand.decode_file_lines(path, content) or []
    ]
    lines_df = maintenance.collect_lines(spark, data_dir)
    assert (
        collect_rows(
            lines_df.orderBy("segment_id", "byte_offset").drop("line_id", "byte_offset")
        )
        == expected
    )
    assert lines_df.select("line_id").distinct().count() == len(expected)


@pytest.mark.parametrize(
    "path, pack", [("/var/log/syslog", bytes), ("/var/log/syslog.2.gz", gzip.compress)]
)
def test_byte_offsets_are_correct_across_chunks(spark, path, pack):
    lines = [
        b"",
        b"ill-formed \xff\xe2\x82",
        "é\r".encode(),
        *(b"x" * (n % 300) for n in range(20_000)),
        b"end",
    ]
    row = (1, "a", path, awkward.BASE_TIME, pack(b"\xef\xbb\xbf" + b"\n".join(lines)))
    lines_df = rotated_files.unpack_files(
        spark.createDataFrame([row], INPUT_TABLE_SCHEMAS["log_files"])
    ).lines
    offsets = accumulate((len(line) + 1 for line in lines[:-1]), initial=3)
    decoded_lines = (line.decode(errors="replace") for line in lines)
    assert_rows_equal(
        lines_df.select("byte_offset", "line"), zip(offsets, decoded_lines, strict=True)
    )


def test_missing_rows_account_for_duplicates(spark):
    rng = random.Random(12)
    expected = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(["x", None]),
            rng.choice(["x", None]),
        )
        for _ in range(900)
    ]
    actual = expected[:880] + [(1, "extra", None), (99, None, None), (77, "x", None)]
    expected += [(77, None, "x"), *[(88, "flood", None)] * 25_000]
    dfs = [
        spark.createDataFrame(rows, "part INT, a STRING, b STRING")
        for rows in (expected, actual)
    ]
    missing = Counter(expected) - Counter(actual)
    assert_rows_equal(find_missing_rows(*dfs, F.col("part")), missing.elements())
    assert_rows_equal(
        find_mismatched_partitions(*dfs, "part"), {(1,), *(row[:1] for row in missing)}
    )


def test_load_missing_rows_recovers_from_crash_and_is_idempotent(
    spark, space, awkward_dir
):
    deliveries_df = read_table(spark, awkward_dir, "topic_messages")
    table = space.shards().partitioned_table()
    # The first crash happens before the shards are registered in the catalog, and the second after.
    for partial_df in (
        deliveries_df.filter("delivery_id < 400"),
        deliveries_df.filter("delivery_id < 900"),
    ):
        with crash_after(HadoopPath, "move_to"):
            backfill.load_missing_rows(partial_df, table)
    backfill.load_missing_rows(deliveries_df, table)
    files = table.files_of(table.partitions())
    backfill.load_missing_rows(deliveries_df, table)
    assert table.files_of(table.partitions()) == files
    assert_matches_sql(space.shards().read(), loading.SHARDED_ROWS_SQL, awkward_dir)


def test_load_missing_rows_requires_received_at(spark, space):
    deliveries_df = spark.createDataFrame(
        [(1, 1, awkward.BASE_TIME, None, "{}")], INPUT_TABLE_SCHEMAS["topic_messages"]
    )
    with pytest.raises(ValueError, match="received_at"):
        backfill.load_missing_rows(deliveries_df, space.shards().partitioned_table())
