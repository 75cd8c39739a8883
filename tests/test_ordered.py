"""Tests that blockwise operators match a sequential scan of each key, regardless of block boundaries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweir.analysis.collection import segment_gaps
from logweir.functions.times import floor_div
from logweir.operators import ordered, segments
from logweir.operators.enrichment import enrich_as_of
from logweir.operators.records import add_parsed_time, syslog_records
from logweir.operators.throttling import throttle
from logweir.plans import segments as segment_runs
from logweir.plans.shipping import MACHINE_VALUES_AS_OF_SQL
from logweir.schemas import MACHINE_FIELDS
from logweir.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

EPOCH = datetime(1970, 1, 1)


def make_ordered_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture
def events(spark):
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "b", None]
    values = [None, -2, 1, 5]
    rows = [
        (rng.choice(keys), position, rng.choice(values))
        for position in rng.sample(range(-500, 500), 400)
    ]
    return spark.createDataFrame(
        rows + [("alone", 0, 1)], "key STRING, position BIGINT, value BIGINT"
    )


@pytest.mark.parametrize("widths", [[], [1], [7], [10_000], [64, 8]])
def test_lag_lead_matches_native_window(events, widths):
    offsets = {"second_last": -2, "last": -1, "next": 1, "third": 3}
    blocks = [floor_div(F.col("position"), width) for width in widths]
    actual = ordered.add_lag_lead(
        events, ["key"], ["position"], blocks, F.col("position"), offsets
    )
    expected = events.withColumns(
        {
            name: F.lead("position", offset).over(make_ordered_window())
            for name, offset in offsets.items()
        }
    )
    assert_rows_equal(actual, collect_rows(expected))


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
@pytest.mark.parametrize("width", [1, 30])
def test_running_aggregate_matches_native_window(events, aggregate, width):
    tied_events = events.union(events)
    block = floor_div(F.col("position"), width)
    actual = ordered.add_running_aggregate(
        tied_events, ["key"], F.col("position"), block, "value", aggregate, "so_far"
    )
    assert_rows_equal(
        actual,
        collect_rows(
            tied_events.withColumn(
                "so_far", aggregate("value").over(make_ordered_window())
            )
        ),
    )


def test_trailing_sum_bounds_are_inclusive(spark):
    rng = random.Random(4)
    timestamps = (
        EPOCH + timedelta(seconds=rng.randint(-40, 40), microseconds=rng.randint(-1, 1))
        for _ in range(400)
    )
    rows = [
        (rng.choice("aab"), timestamp, rng.randrange(3)) for timestamp in timestamps
    ]
    df = spark.createDataFrame(rows, "key STRING, at TIMESTAMP, weight BIGINT")
    lookback = timedelta(seconds=10)
    expected = (
        (
            key,
            timestamp,
            weight,
            sum(
                w
                for k, t, w in rows
                if k == key and timestamp - lookback <= t <= timestamp
            ),
        )
        for key, timestamp, weight in rows
    )
    assert_rows_equal(
        ordered.add_trailing_sum(df, ["key"], "at", "weight", 10, "total"), expected
    )


def test_throttle_matches_sequential_scan_on_long_event_chains(spark):
    rng = random.Random(5)
    expected = []
    for key, count in {
        "unbroken": 4000,
        "busy": 900,
        "sparse": 200,
        "single": 1,
    }.items():
        last_emitted = datetime.min
        for second in sorted(rng.sample(range(-2500, 2500), count)):
            timestamp = EPOCH + timedelta(
                seconds=second, microseconds=rng.choice([0, 0, 1])
            )
            last_emitted = (
                timestamp
                if timestamp - last_emitted >= timedelta(seconds=10)
                else last_emitted
            )
            expected.append((key, timestamp, last_emitted))
    df = spark.createDataFrame(
        [row[:2] for row in expected], "key STRING, at TIMESTAMP"
    )
    assert_rows_equal(throttle(df, ["key"], "at", 10, "passed"), expected)


@pytest.mark.parametrize("block_bytes", [1, 700_000, 1 << 40])
def test_segment_results_do_not_depend_on_the_block_size(
    spark, awkward_dir, block_bytes
):
    lines = read_table(spark, awkward_dir, "log_lines")
    joined = segments.join_continuation_lines(lines, block_bytes)
    assert_matches_sql(joined, segment_runs.JOINED_RECORDS_SQL, awkward_dir)
    resolved = segments.resolve_repeat_notices(syslog_records(lines), block_bytes)
    assert_matches_sql(resolved, segment_runs.OCCURRENCES_SQL, awkward_dir)
    context = segments.search_lines_with_context(
        lines, "out of memory", block_bytes=block_bytes
    )
    assert_matches_sql(
        context.drop("byte_offset", "tag", "modified_at"),
        segment_runs.MATCH_CONTEXT_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        segment_gaps(lines, block_bytes), segment_runs.SEGMENT_GAPS_SQL, awkward_dir
    )


@pytest.mark.parametrize("listed_changes", [0, 2, 4])
def test_as_of_enrichment_does_not_depend_on_listed_changes_limit(
    spark, awkward_dir, listed_changes
):
    lines, *lookups = (
        read_table(spark, awkward_dir, name)
        for name in ("log_lines", "machines", "machine_changes")
    )
    enriched = enrich_as_of(
        add_parsed_time(syslog_records(lines)), *lookups, listed_changes
    )
    assert_matches_sql(
        enriched.select("line_id", "change_id", *MACHINE_FIELDS),
        MACHINE_VALUES_AS_OF_SQL,
        awkward_dir,
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [
        ("none", 0),
        ("negative", -3),
        ("few", 3),
        ("exact", 100),
        ("flood", 10_007),
    ]
    repeated = segments.repeat_rows(
        spark.createDataFrame(counts, "line STRING, n BIGINT"), "n", chunk=100
    )
    assert_rows_equal(repeated.groupBy("line").count(), counts[2:])
    assert (
        repeated.filter("line = 'flood'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
