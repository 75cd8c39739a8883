"""Tests for parsing log lines into records and messages. All log lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F

from logweir.operators import enrichment, records, routing
from logweir.operators.rows import format_rows
from logweir.plans import shipping
from logweir.schemas import INPUT_TABLE_SCHEMAS, MESSAGE_KEYS
from logweir.session import default_settings
from tests import awkward, by_hand
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows


def parse_times_in_zones(spark, cases):
    """Parse each case's leading (time, zone) pair and return `time, time_zone, time_stamp`."""
    lines_df = spark.createDataFrame(
        [case[:2] for case in cases], "time STRING, host STRING"
    )
    machines_df = lines_df.select(
        F.col("host").alias("source_host"), F.col("host").alias("time_zone")
    ).distinct()
    zoned_df = enrichment.add_zoned_time(
        lines_df.withColumn("modified_at", F.lit(awkward.BASE_TIME)), machines_df
    )
    return zoned_df.select("time", "time_zone", "time_stamp")


def test_parse_syslog_splits_fields_without_trimming(spark):
    time = "Mar  5 14:02:11"
    cases = [
        (
            f"{time} web1 sshd[812]: Failed password ",
            True,
            time,
            "web1",
            "sshd",
            "812",
            "Failed password ",
        ),
        (
            f"{time} web1 kernel: [12.5] eth0: up",
            True,
            time,
            "web1",
            "kernel",
            None,
            "[12.5] eth0: up",
        ),
        (
            f"{time} db1 /USR/SBIN/CRON[99]: $1\\",
            True,
            time,
            "db1",
            "/USR/SBIN/CRON",
            "99",
            "$1\\",
        ),
        (
            f"{time} db1 last message\u2028repeated\r",
            True,
            time,
            "db1",
            None,
            None,
            "last message\u2028repeated\r",
        ),
        (f"{time} db1 app:", True, time, "db1", "app", None, ""),
        (
            f"{time} db1 app: a joined\n\trecord",
            True,
            time,
            "db1",
            "app",
            None,
            "a joined\n\trecord",
        ),
        (
            "2016-03-15 14:02:11,123 fail2ban.actions: Ban",
            False,
            None,
            None,
            None,
            None,
            None,
        ),
        ("", False, None, None, None, None, None),
    ]
    lines_df = spark.createDataFrame([case[:1] for case in cases], "line STRING")
    assert_rows_equal(records.parse_syslog(lines_df), cases)
    assert "time" not in records.parse_syslog(lines_df, keep_time_key=False).columns


def test_shipping_and_loading_fuzzed_lines_matches_reference(spark):
    rng = random.Random(10)
    seed_lines = [line[5] for line in awkward.build_tables()["log_lines"]]
    mutations = [*" :[]/.-_0123456789aJ$\\\t\r\x00\x85\u2028\u0663😀", "", "", ""]
    lines = []
    for text in rng.choices(seed_lines, k=30_000):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(35)
            text = text[:pos] + rng.choice(mutations) + text[pos + rng.randrange(2) :]
        lines.append(text)
    df = spark.createDataFrame(
        [(line, awkward.BASE_TIME) for line in lines],
        "line STRING, modified_at TIMESTAMP",
    )
    messages_df = records.encode_json(
        enrichment.enrich(records.add_parsed_time(records.syslog_records(df)), {})
    )
    assert_rows_equal(
        format_rows(messages_df).drop("status"),
        by_hand.build_expected_log_rows(lines, "any", awkward.BASE_TIME, {}),
    )


def test_infers_latest_year_not_in_future(spark):
    cases = [
        (
            "Mar  5 14:02:11",
            datetime(2016, 3, 5, 14, 2, 20),
            "2016-03-05T14:02:11+00:00",
        ),
        ("Dec 31 23:59:58", datetime(2017, 1, 1, 0, 0, 5), "2016-12-31T23:59:58+00:00"),
        (
            "Jan 1 00:00:03",
            datetime(2016, 12, 31, 23, 59, 58),
            "2017-01-01T00:00:03+00:00",
        ),
        ("Feb 29 01:00:00", datetime(2017, 3, 1), "2016-02-29T01:00:00+00:00"),
        ("Feb 29 01:00:00", datetime(2018, 3, 1), None),
        ("Feb 30 01:00:00", datetime(2016, 3, 1), None),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "time STRING, modified_at TIMESTAMP"
    )
    assert_rows_equal(records.add_parsed_time(df).drop("time_stamp"), cases)


def test_times_are_parsed_as_utc_regardless_of_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    df = spark.createDataFrame([("Mar  5 14:02:11",)], "time STRING")
    assert (
        records.add_parsed_time(df, year=2011).first().parsed_time
        == "2011-03-05T14:02:11+00:00"
    )


def test_explicit_year_does_not_require_modified_at(spark):
    df = spark.createDataFrame([("Mar  5 14:02:11",)], "time STRING")
    parsed_df = records.add_parsed_time(df, year=2011, zone=F.lit("Asia/Kolkata"))
    assert parsed_df.first().parsed_time == "2011-03-05T08:32:11+00:00"


def test_zoned_time_handles_dst_and_requires_exact_zone_name(spark):
    cases = [
        ("Mar 26 02:30:00", "Europe/Berlin", datetime(2023, 3, 26, 1, 30)),
        ("Oct 29 02:30:00", "Europe/Berlin", datetime(2023, 10, 29, 0, 30)),
        ("Jul  1 12:00:00", "EST", datetime(2023, 7, 1, 17)),
        ("Jul  1 12:00:00", "ROC", datetime(2023, 7, 1, 4)),
        *(
            ("Jul  1 12:00:00", zone, None)
            for zone in ("PST", "+01:00", "utc", "UTC ", "", "SystemV/EST5", "Mars/X")
        ),
    ]
    assert_rows_equal(parse_times_in_zones(spark, cases), cases)


def test_all_zones_match_zoneinfo_around_offset_transitions(spark):
    days = [datetime(2023, 1, 2) + timedelta(days=day) for day in range(360)]
    cases = []
    cutoff = awkward.BASE_TIME.replace(tzinfo=timezone.utc) + timedelta(days=1)
    for zone_name in sorted(available_timezones() - {"Factory", "localtime"}):
        zone = ZoneInfo(zone_name)
        transitions = [
            day
            for day in days
            if zone.utcoffset(day) != zone.utcoffset(day + timedelta(days=1))
        ]
        for local_time in days[:1] + [
            day + timedelta(minutes=30 * step)
            for day in transitions
            for step in range(50)
        ]:
            candidates = (
                local_time.replace(year, tzinfo=zone).astimezone(timezone.utc)
                for year in (2023, 2024)
            )
            expected_utc = max(
                candidate for candidate in candidates if candidate <= cutoff
            ).replace(tzinfo=None)
            cases.append((f"{local_time:%b %d %H:%M:%S}", zone_name, expected_utc))
    assert_rows_equal(parse_times_in_zones(spark, cases), cases)


def test_enrich_accepts_constant_machine_values(spark):
    df = spark.createDataFrame([("web1",)], "host STRING")
    assert_rows_equal(
        enrichment.enrich(df, {"host": "h", "environment": "e", "role": "r"}),
        [("h", "e", "r")],
    )
    assert_rows_equal(enrichment.enrich(df, {"role": "r"}), [("web1", None, "r")])
    with pytest.raises(ValueError, match="unknown machine values"):
        enrichment.enrich(df, {"rack": "1"})


def test_enrich_rejects_duplicate_machines(spark):
    machines_df = spark.createDataFrame(
        [("web1", "a", None, None, None)] * 2, INPUT_TABLE_SCHEMAS["machines"]
    )
    with pytest.raises(ValueError, match="'web1' more than once"):
        enrichment.enrich(spark.createDataFrame([("db1",)], "host STRING"), machines_df)


def test_validate_machines_rejects_duplicates(spark):
    machines_df = spark.createDataFrame(
        [("web1", "a", None, None, None)] * 2, INPUT_TABLE_SCHEMAS["machines"]
    )
    with pytest.raises(ValueError, match="'web1' more than once"):
        enrichment.validate_machines(machines_df)


@pytest.mark.parametrize(
    "threshold, join", [("1m", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_validated_and_raw_machines_give_same_join_strategy_and_rows(
    spark, capsys, threshold, join
):
    rows = [
        ("web1", "a", "live", "web", None),
        ("db1", None, None, "db", None),
        *[(None, "b", None, None, None)] * 2,
    ]
    machines_df = spark.createDataFrame(rows, INPUT_TABLE_SCHEMAS["machines"])
    df = spark.createDataFrame(
        [("web1",), ("web1",), ("db1",), ("",), (None,)], "host STRING"
    )
    expected = [
        ("a", "live", "web"),
        ("a", "live", "web"),
        ("db1", None, "db"),
        ("", None, None),
        (None, None, None),
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for lookup in (machines_df, enrichment.validate_machines(machines_df)):
            enriched_df = enrichment.enrich(df, lookup)
            enriched_df.explain()
            assert join in capsys.readouterr().out
            assert_rows_equal(enriched_df, expected)


def test_encode_json_emits_single_lines_and_omits_null_fields(spark, data_dir):
    sql = f"SELECT line_id, {', '.join(MESSAGE_KEYS)} FROM ({shipping.enriched_sql(shipping.LINES_SQL)})"
    with connect_duckdb(data_dir) as connection:
        expected = {
            line_id: {
                key: value
                for key, value in zip(MESSAGE_KEYS, values, strict=True)
                if value is not None
            }
            for line_id, *values in connection.sql(sql).fetchall()
        }
    payloads = dict(collect_rows(shipping.encode_json(spark, data_dir)))
    assert {
        line_id: json.loads(payload) for line_id, payload in payloads.items()
    } == expected
    assert not any("\n" in payload or "\r" in payload for payload in payloads.values())


def test_route_by_tag_selects_matching_rule_with_lowest_id(spark):
    rules = [
        (3, "a.*", "one part"),
        (1, "a.b+", "literal"),
        (4, "a**z", "any"),
        (2, "\\E[", "odd"),
    ]
    rules += [
        (5, "*.é😀", "ending"),
        (6, "***m*", "middle"),
        (7, "x" * 70 + "*", "long"),
        (8, "", "empty"),
    ]
    rules_df = spark.createDataFrame(
        rules, "rule_id BIGINT, tag_pattern STRING, route STRING"
    )
    cases = [
        ("a.b+", 1, "literal"),
        ("a.bb", 3, "one part"),
        ("a.", 3, "one part"),
        ("a.b.\nz", 4, "any"),
        ("\\E[", 2, "odd"),
        ("b.é😀", 5, "ending"),
        ("b.c.me", 6, "middle"),
        ("x" * 71, 7, "long"),
        ("x" * 69, None, None),
        ("", 8, "empty"),
        ("A.b", None, None),
        ("az\n", None, None),
        (None, None, None),
    ]
    tags_df = spark.createDataFrame([case[:1] for case in cases], "tag STRING")
    assert_rows_equal(routing.route_by_tag(tags_df, rules_df), cases)
    assert_rows_equal(
        routing.route_by_tag(tags_df, rules_df.limit(0)),
        ((tag, None, None) for tag, _, _ in cases),
    )


def test_tags_are_prefixed_or_replaced(spark):
    tags_df = spark.createDataFrame([("a.b",)], "tag STRING")
    assert_rows_equal(routing.retag(tags_df, prefix="x"), [("xa.b",)])
    assert_rows_equal(routing.retag(tags_df, tag="y"), [("y",)])
    with pytest.raises(ValueError, match="either"):
        routing.retag(tags_df)
