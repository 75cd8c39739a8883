"""Raise alerts from error messages, with throttling to avoid flooding the on-call engineer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.escaping import escape
from logweir.functions.times import MINUTE, add_seconds
from logweir.operators.filters import filter_without_pushdown
from logweir.operators.joins import Lookup
from logweir.operators.rows import extract_valid_rows
from logweir.operators.throttling import throttle
from logweir.scratch import materialize
from logweir.sinks.control import FLUSH_INTERVAL, start
from logweir.streaming.state import (
    HOURLY,
    TimeBuckets,
    each_materialized_batch,
    get_or_create_summary_table,
)

_ALERT_SCHEMA = "delivery_id BIGINT, host STRING, ident STRING, alert_at TIMESTAMP, suppressed BIGINT"


def raise_throttled_alerts(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    marker: str = "ERROR",
    period_seconds: int = 15 * MINUTE,
    buckets: TimeBuckets = HOURLY,
) -> StreamingQuery:
    """Write an alert to `table` for messages that start with `marker`, once per host, ident and period.

    Each alert counts its `suppressed` messages, which do not extend the throttle period. Batches must arrive in
    `received_at` order, which holds when that is the loader's processing time. A late message timestamped before
    the latest alert is suppressed by that alert.
    """
    alerts_table = get_or_create_summary_table(
        deliveries.sparkSession, table, _ALERT_SCHEMA
    )
    rows = extract_valid_rows(
        deliveries, keep=["delivery_id", "received_at"], mentioning=[marker]
    )
    starts_with_marker = F.col("message").startswith(escape(F.lit(marker)))
    errors = filter_without_pushdown(rows, starts_with_marker).select(
        _service_key(), "delivery_id", "received_at"
    )

    def count_by_timestamp(batch: DataFrame) -> DataFrame:
        grouped = batch.groupBy("service", "received_at")
        return grouped.agg(
            F.min("delivery_id").alias("delivery_id"), F.count("*").alias("rows")
        )

    def upsert_alerts(error_counts: DataFrame, write_id: str) -> None:
        earliest_micros = error_counts.agg(F.unix_micros(F.min("received_at"))).first()[
            0
        ]
        if earliest_micros is not None:
            cutoff = add_seconds(
                F.timestamp_micros(F.lit(earliest_micros)), -period_seconds
            )
            recent_alerts = alerts_table.read().filter(
                buckets.may_follow(cutoff) & (F.col("alert_at") > cutoff)
            )
            updates = _compute_alert_updates(
                error_counts, recent_alerts, period_seconds
            )
            alerts_table.upsert(
                materialize(buckets.place(updates, "alert_at")),
                ["delivery_id"],
                write_id,
            )

    return start(
        each_materialized_batch(errors, upsert_alerts, count_by_timestamp),
        checkpoint,
        interval,
    )


def _service_key() -> Column:
    """Build a null-safe join key from host and ident. The struct is never null, even when its fields are."""
    return F.struct("host", "ident").alias("service")


def _compute_alert_updates(
    error_counts: DataFrame, recent_alerts: DataFrame, period_seconds: int
) -> DataFrame:
    """Return the `recent_alerts` whose suppressed counts changed, plus new alerts for the remaining errors."""
    latest_alerts = recent_alerts.groupBy(_service_key()).agg(
        F.max(F.struct("alert_at", "delivery_id", "suppressed")).alias("open")
    )
    joined = Lookup.store(latest_alerts).join(error_counts, ["service"])
    is_suppressed = (
        F.col("received_at") < add_seconds("open.alert_at", period_seconds)
    ).eqNullSafe(True)
    updated_alerts = (
        joined.filter(is_suppressed)
        .groupBy("service", "open.alert_at", "open.delivery_id")
        .agg((F.max("open.suppressed") + F.sum("rows")).alias("suppressed"))
    )
    new_alerts = (
        throttle(
            joined.filter(~is_suppressed).drop("open"),
            ["service"],
            "received_at",
            period_seconds,
            "alert_at",
        )
        .groupBy("service", "alert_at")
        .agg(
            F.min_by("delivery_id", "received_at").alias("delivery_id"),
            (F.sum("rows") - 1).alias("suppressed"),
        )
    )
    return updated_alerts.unionByName(new_alerts).select(
        "service.*", "delivery_id", "alert_at", "suppressed"
    )
