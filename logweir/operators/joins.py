"""Skew-tolerant joins between log rows and lookup tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.scratch import materialize_with_sum

NUM_SALTS = 16
# Up to this size, replicating the whole lookup per salt is cheaper than scanning the other side for hot keys.
COPIED_BYTES = 1 << 30
# A key is hot if it appears in at least 1 in N rows. Hot keys get N salts.
HOT_KEY_ONE_IN = 1000
# Used when the session sets no broadcast threshold. Measured sizes allow a higher limit than Spark's estimates do.
BROADCAST_LIMIT = "64m"

_ROW_OVERHEAD, _FIELD_OVERHEAD = 32, 8


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its measured size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def measure(cls, table: DataFrame) -> Lookup:
        """Create a lookup by measuring the size of `table`. Triggers a job."""
        return cls(
            table, table.agg(F.sum(estimate_row_bytes(table))).collect()[0][0] or 0
        )

    @classmethod
    def store(cls, table: DataFrame) -> Lookup:
        """Materialize an expensive `table` in the shared scratch directory, measuring it in the same pass."""
        return cls(*materialize_with_sum(table, estimate_row_bytes(table)))

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        """Join a batch or streaming `df` to the lookup; `how` is `left`, `inner`, `semi` or `anti`.

        A lookup within the session's broadcast threshold is broadcast, so `df` is not shuffled.
        Otherwise the join is salted to spread each hot key over `NUM_SALTS` partitions, which adaptive
        execution can split further. In batch joins, a lookup larger than `COPIED_BYTES` is not fully replicated:
        only its hot keys are, with many more salts.
        """
        if self.size <= self._broadcast_threshold():
            return df.join(F.broadcast(self.table), list(keys), how)
        salt_count = (
            F.lit(NUM_SALTS)
            if df.isStreaming or self.size <= COPIED_BYTES
            else salt_count_by_key(df, keys)
        )
        salted = df.withColumn("_salt", F.spark_partition_id() % salt_count)
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    def join_stored(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Like `join`, for a lookup that grows with `df`, which must be a batch that is cheap to scan three times.

        If the lookup is too large to broadcast, its hot keys are split into a separate small lookup. All other keys
        use a plain sort-merge join, so their lookup rows are shuffled once rather than once per salt.
        """
        if self.size <= self._broadcast_threshold():
            return self.join(df, keys, how)
        is_hot = _is_hot_key_candidate(df, keys)
        hot_joined = lookup_join(
            df.filter(is_hot), self.table.filter(is_hot), keys, how
        )
        return hot_joined.unionByName(
            df.filter(~is_hot).join(self.table.hint("merge"), list(keys), how)
        )

    def _broadcast_threshold(self) -> int:
        setting = (
            self.table.sparkSession.conf.get(
                "spark.sql.autoBroadcastJoinThreshold", None
            )
            or BROADCAST_LIMIT
        )
        number, unit = re.fullmatch(
            r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
        ).groups()
        return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Measure `lookup` and join `df` to it; see `Lookup.join`."""
    return Lookup.measure(lookup).join(df, keys, how)


def salt_count_by_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a key's salt count, usable on either join side: `HOT_KEY_ONE_IN` if it may be hot in `df`, else 1."""
    return F.when(_is_hot_key_candidate(df, keys), HOT_KEY_ONE_IN).otherwise(1)


def _is_hot_key_candidate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a key may be hot. One pass finds up to `HOT_KEY_ONE_IN` candidates, with no false negatives."""
    # Equal values have the same hash only if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema.toNullable()[key].dataType) for key in keys)
    )
    candidates = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], 1 / HOT_KEY_ONE_IN)
        .first()[0]
    )
    return key_hash.isin(candidates)


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `table`, in bytes."""
    text_bytes = F.octet_length(F.struct(*table.columns).cast("string"))
    return text_bytes + _ROW_OVERHEAD + _FIELD_OVERHEAD * len(table.columns)
