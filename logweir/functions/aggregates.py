"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_SALT_BUCKETS = 512


def sum_bytes(col_name: str) -> Column:
    """Sum the UTF-8 byte lengths of a string column, treating null as 0."""
    return F.sum(F.coalesce(F.octet_length(col_name), F.lit(0)))


def most_frequent(value_col: str, count_col: str = "count") -> Column:
    """Return the non-null `value_col` with the highest `count_col`, breaking ties by the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]


def sketch_salt() -> Column:
    """Return a salt to add to the grouping keys in the first stage of a two-stage sketch aggregation.

    Every task emits one sketch per group. Without salting, all of a day's sketches would be shuffled to one task.
    """
    return F.spark_partition_id() % SKETCH_SALT_BUCKETS
