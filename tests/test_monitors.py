"""Tests that streaming monitors match the batch result regardless of micro-batch boundaries and crashes."""

from __future__ import annotations

import random
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

from logweir import Table, Topic, read_topic, supervise
from logweir.plans import loading, monitoring
from logweir.schemas import LOG_ROW_SCHEMA
from logweir.sinks.control import start
from logweir.sources.tables import read_table
from logweir.streaming import alerts, attacks, loader, monitors
from logweir.streaming.replay import replay_in_order
from logweir.streaming.state import TimeBuckets
from tests import awkward, wordings
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import crash_after


def stored_rows(table):
    return table.drop("bucket")


MONITORS = {
    "hourly volume": (
        monitors.track_hourly_volume,
        stored_rows,
        monitoring.HOURLY_VOLUME_SQL,
    ),
    "bad payloads": (
        monitors.watch_bad_payloads,
        stored_rows,
        monitoring.BAD_PAYLOAD_WINDOWS_SQL,
    ),
    "hosts": (
        monitors.track_hosts,
        monitors.flag_quiet_hosts,
        monitoring.HOST_LAST_SEEN_SQL,
    ),
    "attack sessions": (
        attacks.track_attack_sessions,
        attacks.attack_sessions,
        monitoring.ATTACK_SESSIONS_SQL,
    ),
    "ban evidence": (
        attacks.track_ban_evidence,
        stored_rows,
        monitoring.BAN_EVIDENCE_SQL,
    ),
    "alerts": (
        alerts.raise_throttled_alerts,
        stored_rows,
        monitoring.THROTTLED_ALERTS_SQL,
    ),
    "distinct messages": (
        loader.load_without_redeliveries,
        stored_rows,
        loading.DISTINCT_MESSAGES_SQL,
    ),
    "distinct messages within a horizon": (
        partial(loader.load_without_redeliveries, horizon="1 day"),
        stored_rows,
        loading.DISTINCT_MESSAGES_SQL,
    ),
}


@pytest.fixture
def feed(spark, space, tmp_path):
    """Return a function that writes any given deliveries to a new topic file and runs a monitor until caught up."""

    def run_monitor(monitor, deliveries=None):
        if deliveries is not None:
            awkward.write_file(
                tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
                "topic_messages",
                deliveries,
            )
        stream = read_topic(spark, Topic(str(tmp_path), "parquet"))
        table = space.table_name("summary")
        supervise(monitor(stream, table, space.checkpoint("monitor"), interval=None))
        return spark.table(table)

    return run_monitor


@pytest.mark.parametrize("name", MONITORS)
def test_batches_crashes_and_restarts_do_not_change_the_result(feed, awkward_dir, name):
    monitor, view, sql = MONITORS[name]
    deliveries = awkward.build_tables()["topic_messages"]
    if name == "alerts":
        deliveries.sort(key=lambda delivery: (delivery[3], delivery[0]))
    feed(monitor, deliveries[:400])
    feed(monitor, [])
    with crash_after(Table, "take_files" if "distinct" in name else "replace"):
        feed(monitor, deliveries[400:900])
    feed(monitor, deliveries[900:])
    assert_matches_sql(view(feed(monitor)), sql, awkward_dir)


@pytest.mark.parametrize("name", ["attack sessions", "ban evidence", "alerts"])
def test_short_buckets_and_out_of_range_timestamps_do_not_change_the_result(
    feed, awkward_dir, name
):
    monitor, view, sql = MONITORS[name]
    deliveries = sorted(
        awkward.build_tables()["topic_messages"],
        key=lambda delivery: (delivery[3], delivery[0]),
    )
    for batch in (deliveries[:1300], deliveries[1300:1310], deliveries[1310:]):
        table = feed(
            partial(monitor, buckets=TimeBuckets(600, range(2024, 2025))), batch
        )
    assert_matches_sql(view(table), sql, awkward_dir)


def make_delivery(delivery_id, seconds, ident, message):
    """Build a synthetic delivery timestamped `seconds` after `awkward.BASE_TIME`."""
    timestamp = awkward.BASE_TIME + timedelta(seconds=seconds)
    payload = f'{{"host":"a","ident":"{ident}","message":"{message}","parsed_time":"{timestamp}"}}'
    return delivery_id, delivery_id, timestamp, timestamp, payload


def make_failed_login(delivery_id, seconds):
    return make_delivery(
        delivery_id, seconds, "sshd", "Failed password for root from 192.0.2.1 port 22"
    )


@pytest.mark.parametrize("name", ["attack sessions", "ban evidence", "alerts"])
def test_batch_does_not_read_or_rewrite_older_partitions(spark, space, feed, name):
    def make_daily_deliveries(day_offset, seconds=43_200):
        offset_seconds = day_offset * 86_400 + seconds
        first_id = 3 * (day_offset + seconds)
        ban = make_delivery(
            first_id + 1,
            offset_seconds,
            "fail2ban.actions",
            "NOTICE [sshd] Ban 192.0.2.1",
        )
        return [
            make_failed_login(first_id, offset_seconds),
            ban,
            make_delivery(first_id + 2, offset_seconds, "app", "ERROR"),
        ]

    def list_data_files():
        tables = (
            space.table_name(table.name)
            for table in spark.catalog.listTables(space.database)
        )
        return {
            Path(urlparse(file).path)
            for table in tables
            for file in spark.table(table).inputFiles()
        }

    monitor = MONITORS[name][0]
    feed(
        monitor,
        [
            delivery
            for day_offset in range(-100, 0)
            for delivery in make_daily_deliveries(day_offset)
        ]
        + make_daily_deliveries(0, 3_600),
    )
    existing_files = list_data_files()
    # Corrupt the existing files so that any attempt to read them fails.
    for file in existing_files:
        file.write_bytes(b"?" * file.stat().st_size)
    feed(monitor, make_daily_deliveries(0))
    assert (
        len(existing_files) > 100
        and existing_files < list_data_files()
        and len(list_data_files() - existing_files) <= 2
    )


def test_replay_emits_multiple_batches_in_arrival_order(spark, space, awkward_dir):
    deliveries = read_table(spark, awkward_dir, "topic_messages")
    batch_stats = []

    def record_batch_stats(batch, _):
        batch_stats.append(
            batch.selectExpr("min(received_at)", "max(received_at)", "count(*)").first()
        )

    def start_query(stream):
        return start(
            stream.writeStream.foreachBatch(record_batch_stats),
            space.checkpoint("replay"),
            "100 milliseconds",
        )

    replay_in_order(deliveries, start_query, space.path("replay"), min_batches=4)
    assert (
        len(batch_stats) == 4
        and sum(count for _, _, count in batch_stats) == deliveries.count()
    )
    assert all(earlier[1] < later[0] for earlier, later in pairwise(batch_stats))


def test_late_failed_login_merges_sessions_across_midnight(feed):
    before_merge = feed(
        attacks.track_attack_sessions,
        [make_failed_login(1, -600), make_failed_login(2, 600)],
    )
    assert attacks.attack_sessions(before_merge).count() == 2
    after_merge = feed(attacks.track_attack_sessions, [make_failed_login(3, 0)])
    assert_rows_equal(
        attacks.attack_sessions(after_merge).select("failures", "host_count"), [(3, 1)]
    )


def test_late_failed_login_from_previous_day_counts_toward_existing_ban(feed):
    feed(
        attacks.track_ban_evidence,
        [make_delivery(1, 300, "fail2ban.actions", "NOTICE [sshd] Ban 192.0.2.1")],
    )
    bans = feed(
        attacks.track_ban_evidence,
        [make_failed_login(2, -300), make_failed_login(3, -301)],
    )
    assert_rows_equal(bans.select("delivery_id", "failures"), [(1, 1)])


def test_error_older_than_latest_alert_is_suppressed(feed):
    feed(alerts.raise_throttled_alerts, [make_delivery(1, 5000, "app", "ERROR")])
    alerts_df = feed(
        alerts.raise_throttled_alerts,
        [make_delivery(2, 0, "app", "ERROR"), make_delivery(3, 5900, "app", "ERROR")],
    )
    assert_rows_equal(alerts_df.select("delivery_id", "suppressed"), [(1, 1), (3, 0)])


@pytest.mark.usefixtures("no_broadcasts")
def test_only_unseen_templates_are_flagged_and_stay_flagged_across_restarts(
    spark, feed
):
    def make_monitor(messages):
        history = spark.createDataFrame(
            [(None, None, "a", "app", None, None, message) for message in messages],
            LOG_ROW_SCHEMA,
        )
        return partial(monitors.watch_new_templates, history=history)

    known_messages = [
        f"user {name} has logged in" for name in ("ash", "birch", "cedar", "elm")
    ]
    feed(
        make_monitor(known_messages),
        [
            make_delivery(1, 0, "app", "user fir has logged in"),
            make_delivery(2, 0, "app", "disk 1 is on fire"),
        ],
    )
    second_batch = [
        make_delivery(3, 9, "app", "disk 2 is on fire"),
        make_delivery(4, 9, "cron", known_messages[0]),
        make_delivery(5, 9, "app", "halted"),
    ]
    with crash_after(Table, "replace"):
        feed(make_monitor(known_messages), second_batch)
    flagged = feed(make_monitor([*known_messages, "disk 1 is on fire", "halted"]))
    expected = [
        ("app", "disk <*> is on fire", 2),
        ("cron", known_messages[0], 1),
        ("app", "halted", 1),
    ]
    assert_rows_equal(flagged.select("ident", "template", "row_count"), expected)


def test_detects_new_templates_among_1000_known_templates_and_single_token_messages(
    spark, feed
):
    rng = random.Random(3)
    new_template, *known_templates = wordings.generate_templates(rng, 1001)
    known_messages = [
        wordings.fill_template(rng, template) for template in known_templates * 12
    ] + wordings.NAMES[:50]
    history = spark.createDataFrame(
        [(None, None, "a", "app", None, None, message) for message in known_messages],
        LOG_ROW_SCHEMA,
    )
    new_messages = [wordings.fill_template(rng, new_template), "halted"]
    stream_messages = [
        wordings.fill_template(rng, template) for template in known_templates
    ] + new_messages
    monitor = partial(monitors.watch_new_templates, history=history)
    flagged = feed(
        monitor,
        [
            make_delivery(delivery_id, 0, "app", message)
            for delivery_id, message in enumerate(stream_messages)
        ],
    )
    assert_rows_equal(flagged.select("template"), zip(new_messages))


def test_new_template_rate_is_low_on_sample_data(spark, sample_dir):
    flagged_count = sum(
        row.row_count
        for row in monitoring.stream_new_templates(spark, sample_dir).collect()
    )
    assert (
        0
        < flagged_count
        < 0.02 * read_table(spark, sample_dir, "topic_messages").count()
    )
