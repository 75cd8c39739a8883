"""Compare large DataFrames that have no key, using multiset semantics: duplicate rows count separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import Lookup
from logweir.operators.segments import repeat_rows


def find_mismatched_partitions(
    expected: DataFrame, actual: DataFrame, partition_col: str
) -> DataFrame:
    """Return the `partition_col` values in `expected` whose rows do not exactly match those in `actual`.

    Only a row count and a checksum per partition are shuffled.
    """
    return (
        _compute_partition_checksums(expected, partition_col)
        .exceptAll(
            _compute_partition_checksums(actual.select(expected.columns), partition_col)
        )
        .select(partition_col)
    )


def find_missing_rows(
    expected: DataFrame, actual: DataFrame, partition_key: Column
) -> DataFrame:
    """Return `expected.exceptAll(actual)`, shuffling only the partitions reported by `find_mismatched_partitions`.

    Choose `partition_key` so that rows likely to be missing together share the same value.
    """
    columns = expected.columns
    expected, actual = (
        df.select(*columns, F.xxhash64(partition_key).alias("_part"))
        for df in (expected, actual)
    )
    signed_rows = expected.withColumn("_copies", F.lit(1)).union(
        actual.withColumn("_copies", F.lit(-1))
    )
    candidates = Lookup.store(
        find_mismatched_partitions(expected, actual, "_part")
    ).join(signed_rows, ["_part"], "semi")
    return repeat_rows(
        candidates.groupBy(columns).agg(F.sum("_copies").alias("_copies")), "_copies"
    )


def _compute_partition_checksums(df: DataFrame, partition_col: str) -> DataFrame:
    """Return the row count and an order-independent checksum for each partition."""
    # xxhash64 skips nulls, so also hash the null flags to detect a value that moved to another column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.groupBy(partition_col).agg(
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20, 0)")).alias("checksum"),
    )
