"""Event-time rate limiting: accept the first event, then the first one at least a period later, and so on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import MICROS_PER_SECOND, floor_div
from logweir.operators.ordered import add_running_aggregate
from logweir.scratch import materialize_counting


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the key's latest timestamp accepted by the rate limit, at or before each event.

    A sequential scan per key would send a hot key to a single task. Instead, each event is linked to the one
    that would be accepted next, and the links are traversed by pointer doubling in O(log n) iterations, where n
    is the length of the longest unbroken chain. Keys must not be null, and timestamps must be distinct per key.
    """
    period = period_seconds * MICROS_PER_SECOND
    with_micros = events.withColumn("_at", F.unix_micros(time_col))
    accepted = _find_reachable_timestamps(
        _links(with_micros.select(*keys, "_at"), keys, period), keys
    )
    timeline = with_micros.unionByName(
        accepted.withColumn("_passed", F.col("_at")), allowMissingColumns=True
    )
    latest = add_running_aggregate(
        timeline,
        keys,
        F.col("_at"),
        floor_div(F.col("_at"), period),
        "_passed",
        F.max,
        output_col,
    )
    return latest.filter(F.col("_passed").isNull()).select(
        *events.columns, F.timestamp_micros(output_col).alias(output_col)
    )


def _links(events: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Link each event to `_next`, the first at least a period later, and flag those guaranteed to be accepted.

    Timestamps are bucketed into slots of one period. Each event emits a probe row in the following slot to look
    up `_next`. If there is no match, `_next` is the first timestamp after that slot.
    """
    event_time = F.col("_at")
    is_probe = F.col("_when") != F.col("_at")
    descending_window = Window.partitionBy(
        *keys, floor_div(F.col("_when"), period)
    ).orderBy(F.desc("_when"))
    return (
        events.withColumn("_when", F.explode(F.array(event_time, event_time + period)))
        .withColumn(
            "_found", F.min(F.when(~is_probe, event_time)).over(descending_window)
        )
        .filter(is_probe)
        .withColumn("_slot", floor_div(event_time, period))
        .join(_compute_slot_lookahead(events, keys, period), [*keys, "_slot"])
        .withColumns(
            {
                "_next": F.coalesce("_found", "_beyond"),
                "_passes": event_time.eqNullSafe(F.col("_after_pause")),
            }
        )
        .select(*keys, "_at", "_next", "_passes")
    )


def _compute_slot_lookahead(
    events: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Compute `_after_pause` and `_beyond` for each key and slot.

    `_after_pause` is the slot's first timestamp, or null if the previous event is less than a period earlier.
    `_beyond` is the first timestamp after the next slot.
    """
    slots = events.groupBy(*keys, floor_div(F.col("_at"), period).alias("_slot"))
    slots = slots.agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    window = Window.partitionBy(*keys).orderBy("_slot")
    gap = F.col("_first") - F.lag("_last").over(window)
    next_start, second_next_start = (
        F.lead("_first", offset).over(window) for offset in (1, 2)
    )
    is_adjacent = floor_div(next_start, period) == F.col("_slot") + 1
    return slots.select(
        *keys,
        "_slot",
        F.when(gap.isNull() | (gap >= period), F.col("_first")).alias("_after_pause"),
        F.when(is_adjacent, second_next_start).otherwise(next_start).alias("_beyond"),
    )


def _find_reachable_timestamps(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the timestamps flagged `_passes` and all those reachable from them via `_next`, by pointer doubling."""
    links, frontier_size = materialize_counting(
        links, F.col("_passes") & F.col("_next").isNotNull()
    )
    while frontier_size:
        targets = links.filter(F.col("_next").isNotNull()).groupBy(
            *keys, F.col("_next").alias("_at")
        )
        with_incoming = links.join(
            targets.agg(F.max("_passes").alias("_reached")), [*keys, "_at"], "left"
        )
        # Prune unaccepted timestamps with no incoming link, since they are no longer reachable.
        candidates = with_incoming.filter(
            F.col("_passes") | F.col("_reached").isNotNull()
        )
        successors = links.select(
            *keys, F.col("_at").alias("_next"), F.col("_next").alias("_after")
        )
        doubled_links = candidates.join(successors, [*keys, "_next"], "left").select(
            *keys,
            "_at",
            F.col("_after").alias("_next"),
            (F.col("_passes") | F.col("_reached")).alias("_passes"),
            (~F.col("_passes") & F.col("_reached")).alias("_is_new"),
        )
        links, frontier_size = materialize_counting(doubled_links, F.col("_is_new"))
    return links.filter("_passes").select(*keys, "_at")
