"""Streaming jobs that track password attacks.

A host's backlog can arrive days late and must still be counted. That rules out watermarks, and therefore Spark's
session windows and stream-stream joins. These jobs keep their state in tables instead, and each micro-batch
recomputes only the state that its events can affect.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.analysis.events import (
    BAN_PHRASE,
    FAILURE_PHRASE,
    ban_events,
    failed_passwords,
)
from logweir.functions.times import MINUTE, add_seconds, time_slot
from logweir.operators.filters import filter_without_pushdown, filter_not_null
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import sessionize_slots, add_trailing_sum
from logweir.operators.rows import extract_valid_rows
from logweir.scratch import materialize
from logweir.sinks.control import FLUSH_INTERVAL, start
from logweir.streaming.state import (
    HOURLY,
    TimeBuckets,
    each_materialized_batch,
    fold_in,
    get_or_create_summary_table,
)

_SESSION_HOST_SCHEMA = "source STRING, first_failure TIMESTAMP, last_failure TIMESTAMP, host STRING, failures BIGINT"
_FAILURE_COUNT_SCHEMA = (
    "host STRING, source STRING, time_stamp TIMESTAMP, weight BIGINT"
)
_BAN_SCHEMA = "delivery_id BIGINT, host STRING, source STRING, banned_at TIMESTAMP, failures BIGINT"
_HOST_SOURCE_KEYS = ["host", "source"]


def track_attack_sessions(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    gap_seconds: int = 10 * MINUTE,
    buckets: TimeBuckets = HOURLY,
) -> StreamingQuery:
    """Sessionize failed password attempts by source. A gap longer than `gap_seconds` ends a session.

    `table` has one row per source, target host and time slot of `gap_seconds`. A slot cannot contain a session gap,
    so a batch updates only the rows for its own failures, regardless of session length. `attack_sessions` merges the
    slots into sessions, so a late failure may merge two sessions.
    """
    sessions_table = get_or_create_summary_table(
        deliveries.sparkSession, table, _SESSION_HOST_SCHEMA
    )
    failures = failed_passwords(
        _extract_timestamped_rows(deliveries, [FAILURE_PHRASE])
    ).select("source", "host", "time_stamp")

    def aggregate_by_slot(spans: DataFrame) -> DataFrame:
        slot_start = F.timestamp_seconds(
            time_slot("first_failure", gap_seconds) * gap_seconds
        ).alias("slot")
        slots = spans.groupBy("source", "host", slot_start).agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
        )
        return buckets.place(slots, "slot").drop("slot")

    spans = failures.selectExpr(
        "*",
        "time_stamp AS first_failure",
        "time_stamp AS last_failure",
        "1 AS failures",
    )
    return start(
        each_materialized_batch(
            spans,
            partial(fold_in, sessions_table, aggregate_by_slot),
            aggregate_by_slot,
        ),
        checkpoint,
        interval,
    )


def attack_sessions(spans: DataFrame, gap_seconds: int = 10 * MINUTE) -> DataFrame:
    """Return one row per session in the `track_attack_sessions` table, with its `failures` and `host_count`."""
    spans_with_slot = spans.withColumn("_slot", time_slot("first_failure", gap_seconds))
    slots = spans_with_slot.groupBy("source", "_slot").agg(
        F.min("first_failure").alias("_from"), F.max("last_failure").alias("_to")
    )
    sessions = sessionize_slots(slots, ["source"], "_from", "_to", gap_seconds).select(
        "source",
        "_slot",
        F.col("session_start").alias("first_failure"),
        F.max("_to")
        .over(Window.partitionBy("source", "session_start"))
        .alias("last_failure"),
    )
    return (
        spans_with_slot.select("source", "_slot", "host", "failures")
        .join(sessions, ["source", "_slot"])
        .groupBy("source", "first_failure", "last_failure")
        .agg(
            F.sum("failures").alias("failures"),
            F.count_distinct("host").alias("host_count"),
        )
    )


def track_ban_evidence(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    lookback_seconds: int = 10 * MINUTE,
    buckets: TimeBuckets = HOURLY,
) -> StreamingQuery:
    """Maintain one row per delivered ban in `table`, with the number of failed password attempts that led to it.

    A failure counts if it matches the ban's host and source and occurred in the `lookback_seconds` up to the ban,
    even if it arrives after the ban. Failure counts are stored in `<table>_failures`.
    """
    if not 0 <= lookback_seconds <= buckets.seconds:
        raise ValueError(
            "the lookback must lie between nothing and the length of a bucket"
        )
    bans_table = get_or_create_summary_table(
        deliveries.sparkSession, table, _BAN_SCHEMA
    )
    failures_table = get_or_create_summary_table(
        deliveries.sparkSession, f"{table}_failures", _FAILURE_COUNT_SCHEMA
    )
    rows = _extract_timestamped_rows(
        deliveries, [FAILURE_PHRASE, BAN_PHRASE], keep=["delivery_id"]
    )

    def sum_by_timestamp(counts: DataFrame) -> DataFrame:
        return buckets.place(
            counts.groupBy(*_HOST_SOURCE_KEYS, "time_stamp").agg(
                F.sum("weight").alias("weight")
            ),
            "time_stamp",
        )

    def upsert_ban_evidence(batch: DataFrame, write_id: str) -> None:
        events = filter_not_null(batch, "host")
        new_failures = materialize(
            sum_by_timestamp(failed_passwords(events).withColumn("weight", F.lit(1)))
        )
        fold_in(failures_table, sum_by_timestamp, new_failures, write_id)

        new_bans = (
            ban_events(events)
            .filter("is_ban")
            .select("delivery_id", *_HOST_SOURCE_KEYS, "time_stamp")
        )
        stored_bans = bans_table.read().withColumnRenamed("banned_at", "time_stamp")
        affected_bans = _get_rows_in_event_range(
            stored_bans, buckets, new_failures, lookback_seconds
        )
        pending_bans = materialize(
            affected_bans.select(new_bans.columns).union(new_bans).distinct()
        )
        updates = _count_failures_before_bans(
            pending_bans,
            _get_rows_in_event_range(
                failures_table.read(), buckets, pending_bans, -lookback_seconds
            ),
            lookback_seconds,
        )
        bans_table.upsert(
            materialize(buckets.place(updates, "banned_at")), ["delivery_id"], write_id
        )

    projected = rows.select("delivery_id", "time_stamp", "host", "ident", "message")
    return start(
        each_materialized_batch(projected, upsert_ban_evidence), checkpoint, interval
    )


def _extract_timestamped_rows(
    deliveries: DataFrame, phrases: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    rows = extract_valid_rows(deliveries, keep, phrases)
    return filter_without_pushdown(rows, F.col("time_stamp").isNotNull())


def _get_rows_in_event_range(
    stored_rows: DataFrame, buckets: TimeBuckets, events: DataFrame, offset_seconds: int
) -> DataFrame:
    """Return stored rows that match an event's host and source and may lie between it and `offset_seconds` later."""
    endpoints = events.select(
        F.explode(
            F.array("time_stamp", add_seconds("time_stamp", offset_seconds))
        ).alias("at")
    )
    bounds = endpoints.agg(
        F.collect_set(buckets.of("at")),
        F.unix_micros(F.min("at")),
        F.unix_micros(F.max("at")),
    )
    affected_buckets, min_micros, max_micros = bounds.collect()[0]
    in_range = F.col("time_stamp").between(
        F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
    )
    candidates = stored_rows.filter(F.col("bucket").isin(affected_buckets) & in_range)
    return lookup_join(
        candidates,
        events.select(_HOST_SOURCE_KEYS).distinct(),
        _HOST_SOURCE_KEYS,
        "semi",
    )


def _count_failures_before_bans(
    bans: DataFrame, failures: DataFrame, lookback_seconds: int
) -> DataFrame:
    join_keys = [*_HOST_SOURCE_KEYS, "time_stamp"]
    timeline = failures.select(*join_keys, "weight").union(
        bans.select(*join_keys, F.lit(0))
    )
    counts = timeline.groupBy(join_keys).agg(F.sum("weight").alias("weight"))
    trailing_counts = add_trailing_sum(
        counts, _HOST_SOURCE_KEYS, "time_stamp", "weight", lookback_seconds, "failures"
    )
    return bans.join(trailing_counts, join_keys).withColumnRenamed(
        "time_stamp", "banned_at"
    )
