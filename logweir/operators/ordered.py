"""Skew-tolerant window operations that avoid sending all of a key's rows to one task.

A plain window partitioned by host or source address sorts all of a key's rows in a single task, and in log data
one key can account for a third of all rows. Here each key's rows are split into ordered blocks, such as ten
minutes or one MiB of a file. Blocks are processed in parallel, and only a row or two per block are combined by key.
A `block` expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    add_seconds,
    time_slot,
)

BLOCK_SECONDS = 10 * MINUTE


def time_block(timestamp: Column | str) -> Column:
    """Return the default block expression for rows ordered by time."""
    return time_slot(timestamp, BLOCK_SECONDS)


def add_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    value: Column,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add a column for each name in `offsets`: the `lead` of `value` by that offset, or its `lag` if negative.

    `value` must not be null; the result is null where the key has no row at that offset. `blocks` go from coarse to
    fine. Interior rows are resolved within their block, and only boundary rows move up to the next coarser level.
    """
    block_cols = [f"_block_{level}" for level in range(len(blocks))]
    max_offset = max(map(abs, offsets.values()))
    pending = df.withColumns(
        {"_value": value, **dict(zip(block_cols, blocks, strict=True))}
    )
    pending = pending.withColumns(dict.fromkeys(offsets, F.lit(None)))
    resolved = []
    for depth in range(len(block_cols), -1, -1):
        window = Window.partitionBy(*keys, *block_cols[:depth]).orderBy(*order)
        offset_values = {
            name: F.coalesce(name, F.lead("_value", offset).over(window))
            for name, offset in offsets.items()
        }
        has_lag, has_lead = (
            F.lead("_value", offset).over(window).isNotNull()
            for offset in (-max_offset, max_offset)
        )
        windowed = pending.withColumns(
            {**offset_values, "_settled": has_lag & has_lead if depth else F.lit(True)}
        )
        resolved.append(windowed.filter("_settled"))
        pending = windowed.filter("NOT _settled")
    return reduce(DataFrame.unionByName, resolved).drop(
        "_value", "_settled", *block_cols
    )


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    block: Column,
    input_col: str,
    aggregate: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the running `aggregate` of `input_col` per key, including the current row and its ties.

    `aggregate` must be able to merge its own partial results, as `sum`, `min` and `max` can. Each block is seeded
    with an extra row holding the aggregate of all preceding blocks. `order` must not be null.
    """
    with_block = df.withColumns({"_block": block, "_order": order})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        with_block.groupBy(*keys, "_block")
        .agg(aggregate(input_col).alias(input_col))
        .withColumn(input_col, aggregate(input_col).over(preceding_blocks))
        .filter(F.col(input_col).isNotNull())
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first("_order")
    )
    seeded = with_block.unionByName(seed_rows, allowMissingColumns=True)
    aggregated = seeded.withColumn(
        output_col, aggregate(input_col).over(running_window)
    )
    return aggregated.filter(F.col("_order").isNotNull()).drop("_block", "_order")


def add_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    weight_col: str,
    seconds: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the per-key sum of `weight_col` over the `seconds` up to `timestamp_col`, bounds inclusive.

    Blocks are as long as the window, so a weight affects only its own block and the next, where it is added
    again and subtracted when it expires. The cost is linear, whereas a range join or a sliding frame is
    quadratic in the size of a burst.
    """
    window_micros = seconds * MICROS_PER_SECOND + 1
    with_micros = df.withColumn("_micros", F.unix_micros(timestamp_col))
    micros = F.col("_micros")
    block = floor_div(F.col("_micros"), window_micros)
    weight = F.col(weight_col)

    row_delta = _delta_entry(block, micros, weight, is_row=True)
    next_block_deltas = [
        _delta_entry(block + 1, micros, weight),
        _delta_entry(block + 1, micros + window_micros, -weight),
    ]
    deltas = F.when(weight != 0, F.array(row_delta, *next_block_deltas)).otherwise(
        F.array(row_delta)
    )
    running_sum = F.sum("_change").over(
        Window.partitionBy(*keys, "_block").orderBy("_at")
    )
    summed = with_micros.select("*", F.inline(deltas)).withColumn(
        output_col, running_sum
    )
    return summed.filter("_is_row").select(*df.columns, output_col)


def sessionize_slots(
    slots: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add `session_start` to time intervals, assigning those at most `gap_seconds` apart to the same session.

    Group events by `time_slot(timestamp, gap_seconds)` first. A slot cannot contain a session boundary, and the
    number of slots per key is bounded by the time range, regardless of the event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.coalesce(
        F.col(start_col) <= add_seconds(max_previous_end, gap_seconds), F.lit(False)
    )
    with_starts = slots.withColumn(
        "session_start", F.when(~continues_session, F.col(start_col))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def _delta_entry(
    block: Column, micros: Column, delta: Column, is_row: bool = False
) -> Column:
    """Build a struct representing a change to the trailing sum within one block."""
    return F.struct(
        block.alias("_block"),
        micros.alias("_at"),
        delta.alias("_change"),
        F.lit(is_row).alias("_is_row"),
    )
