"""Filters that control predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown.

    The optimizer pushes an ordinary filter towards the scan by inlining its column expressions, which re-parses
    every line or payload for each column reference. Filtering with a generator avoids this, as it is not moved.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def extract_matching_messages(
    df: DataFrame, pattern: str, group_names: Sequence[str]
) -> DataFrame:
    """Keep rows whose `message` matches `pattern`, adding its capture groups as the columns `group_names`."""
    extracted = {
        name: F.regexp_extract("message", pattern, index)
        for index, name in enumerate(group_names, start=1)
    }
    return df.filter(F.col("message").rlike(pattern)).withColumns(extracted)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
