"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import floor_div
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import add_running_aggregate
from logweir.scratch import materialize

_VALUES_PER_BLOCK = 1 << 18


def nearest_rank_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the row count (`rows`) and the named `percentiles` of the integer `value_col` for each `key_col`.

    Neither column may be null. Percentiles 0 and 100 give the minimum and maximum.

    Spark's exact percentile holds a group's values in memory. This ranks a histogram of the values by a running
    sum instead, so memory use does not grow with group size.
    """
    histogram = materialize(df.groupBy(key_col, value_col).count())
    value = F.col(value_col)
    ranked = add_running_aggregate(
        histogram,
        [key_col],
        value,
        floor_div(value, _VALUES_PER_BLOCK),
        "count",
        F.sum,
        "rank",
    )
    group_sizes = histogram.groupBy(key_col).agg(F.sum("count").alias("rows"))
    rank_conditions = {
        name: 100 * F.col("rank") >= percent * F.col("rows")
        for name, percent in percentiles.items()
    }
    aggregates = (
        F.min(F.when(condition, value)).alias(name)
        for name, condition in rank_conditions.items()
    )
    return (
        lookup_join(ranked, group_sizes, [key_col], "inner")
        .groupBy(key_col, "rows")
        .agg(*aggregates)
    )
