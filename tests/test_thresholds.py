"""Boundary tests for reports, using synthetic rows at and near each threshold."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from logweir.analysis import attacks, reliability, volume
from logweir.learning.forecast import forecast_volume
from logweir.maintenance.shards import expire_shards
from logweir.schemas import INPUT_TABLE_SCHEMAS
from tests.compare import assert_rows_equal

START = datetime(2023, 12, 1)
MICROSECOND = 1e-6


def row(seconds=0, ident="app", message="text", role="web"):
    return (
        "20231201",
        START + timedelta(seconds=seconds),
        None,
        "a",
        ident,
        None,
        role,
        message,
    )


@pytest.fixture
def history(spark):
    return lambda rows: spark.createDataFrame(rows, INPUT_TABLE_SCHEMAS["log_history"])


def test_crash_loop_allows_gap_of_at_most_five_minutes(history):
    offsets = [0, 300, 300, 600, 900 + MICROSECOND, 1000]
    crashes_df = history(
        [
            row(seconds, "init", "service web exited with status 1")
            for seconds in offsets
        ]
    )
    assert_rows_equal(
        reliability.crash_loops(crashes_df),
        [("a", "web", START, START + timedelta(seconds=600), 3)],
    )


def test_spike_must_exceed_three_times_trailing_24_hour_mean(history):
    baselines = {"exactly": [-24] * 160, "over": [-24] * 159 + [-25]}
    rows = [
        row(3600 * hours, role=role)
        for role, offsets in baselines.items()
        for hours in offsets + [0] * 20
    ]
    spikes_df = volume.volume_spikes(history(rows)).filter("hour_start = '2023-12-01'")
    assert_rows_equal(spikes_df, [("over", START, 20, 159)])


def test_frequent_message_threshold_is_inclusive(history):
    rows = [row(message="flood")] * 2 + [row(message=f"unique {i}") for i in range(18)]
    assert_rows_equal(
        volume.frequent_messages(history(rows), one_in=10), [("app", "flood", 2)]
    )


def test_ban_interval_excludes_both_endpoints(history):
    bans = [
        row(0, "fail2ban.actions", f"NOTICE [sshd] Ban {source_ip}")
        for source_ip in ("192.0.2.1", "192.0.2.2")
    ]
    offsets = [0, MICROSECOND, 600 - MICROSECOND, 600]
    failures = [
        row(seconds, "sshd", "Failed password for root from 192.0.2.1 port 22")
        for seconds in offsets
    ]
    assert_rows_equal(
        attacks.failures_while_banned(history(bans + failures)),
        [("192.0.2.1", 1, 4, 2)],
    )


def test_training_window_includes_start_and_requires_full_week(history):
    df = history(
        [
            row(0, role="first"),
            row(-MICROSECOND, role="too early"),
            row(7 * 86_400, role="too late"),
        ]
    )
    assert_rows_equal(
        forecast_volume(df, START.date(), 7, 1).groupBy("role").count(), [("first", 24)]
    )
    with pytest.raises(ValueError, match="whole week"):
        forecast_volume(df, START.date(), 6, 1)


def test_retention_keeps_at_least_the_latest_day(space, awkward_dir):
    table = space.stored_history(awkward_dir)
    cold_table = space.table("cold", partition_by="shard")
    with pytest.raises(ValueError, match="at least one day"):
        expire_shards(table, cold_table, keep_days=0)
    expire_shards(table, cold_table, keep_days=1)
    assert table.partitions() == ["20240101"]
