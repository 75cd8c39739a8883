"""Log table search and volume reports by day, host, service and message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.aggregates import sum_bytes, most_frequent
from logweir.functions.text import contains_phrase, mask_numbers
from logweir.functions.times import HOUR, time_slot
from logweir.operators.filters import filter_not_null
from logweir.operators.joins import lookup_join
from logweir.operators.rows import is_error_row
from logweir.scratch import materialize_with_sum

ROLLUP_LEVELS = ("shard", "environment", "role", "ident")


def search_logs(
    history: DataFrame, phrase: str, first_shard: str, last_shard: str
) -> DataFrame:
    """Return rows in the shard range whose stored message contains `phrase`. Other shards are pruned."""
    logs_in_range = history.filter(F.col("shard").between(first_shard, last_shard))
    return logs_in_range.filter(contains_phrase(F.col("message"), phrase))


def volume_rollup(history: DataFrame) -> DataFrame:
    """Roll up row, message byte and host counts by `ROLLUP_LEVELS`. `depth` is the number of grouping levels used.

    Rows are pre-aggregated per host at the finest grain, so the rollup expands those rather than the full table.
    """
    per_host = history.groupBy(*ROLLUP_LEVELS, "host").agg(
        F.count("*").alias("rows"), sum_bytes("message").alias("bytes")
    )
    # Add a row of zeros so that an empty table still produces a grand total.
    zero_row = history.sparkSession.sql("SELECT 0 AS rows, 0 AS bytes")
    grouped = per_host.unionByName(zero_row, allowMissingColumns=True).rollup(
        *ROLLUP_LEVELS
    )
    totals = grouped.agg(
        (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("message_bytes"),
        F.count_distinct("host").alias("host_count"),
    )
    totals = totals.filter((F.col("row_count") > 0) | (F.col("depth") == 0))
    return totals.select(
        "depth", *ROLLUP_LEVELS, "row_count", "message_bytes", "host_count"
    )


def noisiest_hosts(history: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` hosts by row count per shard, with each host's `share` of the shard and top service."""
    rows = filter_not_null(history, "host").filter(~is_error_row())
    ident_counts = rows.groupBy("shard", "host", "ident").agg(
        F.count("*").alias("rows")
    )
    host_counts = ident_counts.groupBy("shard", "host").agg(
        F.sum("rows").alias("row_count"),
        most_frequent("ident", "rows").alias("top_ident"),
    )
    # Spark also applies the rank limit before the shuffle, so only each task's top hosts are shuffled by shard.
    rank = F.row_number().over(
        Window.partitionBy("shard").orderBy(F.desc("row_count"), "host")
    )
    top_hosts = host_counts.withColumn("place", rank).filter(F.col("place") <= places)
    totals = ident_counts.groupBy("shard").agg(F.sum("rows").alias("total"))
    share = (F.col("row_count") / F.col("total")).alias("share")
    return top_hosts.join(totals, "shard").select(
        "shard", "place", "host", "row_count", share, "top_ident"
    )


def message_templates(history: DataFrame) -> DataFrame:
    """Count message templates (numeric tokens masked) per service. `is_new` flags those only in the latest shard."""
    rows = filter_not_null(history, "message").filter(~is_error_row())
    templates = rows.groupBy(
        "ident", mask_numbers(F.col("message")).alias("template")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("host").alias("host_count"),
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
    )
    return templates.withColumn(
        "is_new", F.col("first_shard") == history.agg(F.max("shard")).scalar()
    )


def volume_spikes(
    history: DataFrame, min_rows: int = 20, factor: int = 3, hours: int = 24
) -> DataFrame:
    """Find hours when a role logged at least `min_rows` rows and over `factor` times its mean for the prior `hours`."""
    hourly_groups = filter_not_null(history, "role", "time_stamp").groupBy(
        "role", time_slot("time_stamp", HOUR).alias("hour")
    )
    trailing_window = (
        Window.partitionBy("role").orderBy("hour").rangeBetween(-hours, -1)
    )
    hourly_counts = hourly_groups.agg(F.count("*").alias("row_count")).select(
        "role",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "row_count",
        F.coalesce(F.sum("row_count").over(trailing_window), F.lit(0)).alias(
            "previous_rows"
        ),
    )
    row_count = F.col("row_count")
    return hourly_counts.filter(
        (row_count >= min_rows) & (hours * row_count > factor * F.col("previous_rows"))
    )


def frequent_messages(history: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: exact texts that make up at least 1 / `one_in` of all messages, with their `row_count`.

    Most messages are unique, so grouping by text would shuffle the whole table. Instead, the first pass counts
    messages per hash bucket, like a count-min sketch. At most `one_in` buckets can reach the threshold, and
    only their messages are then grouped by text, so the result is exact.
    """
    rows = (
        filter_not_null(history, "message")
        .filter(~is_error_row())
        .select("ident", "message")
    )
    rows = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64("ident", "message"), F.lit(32 * one_in))
    )
    bucket_counts, total = materialize_with_sum(
        rows.groupBy("_bucket").count(), F.col("count")
    )
    frequent_buckets = bucket_counts.filter(one_in * F.col("count") >= total).select(
        "_bucket"
    )
    candidates = lookup_join(rows, frequent_buckets, ["_bucket"], "semi")
    counts = candidates.groupBy("ident", "message").agg(F.count("*").alias("row_count"))
    return counts.filter(one_in * F.col("row_count") >= total)
