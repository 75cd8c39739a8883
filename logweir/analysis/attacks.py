"""External attack reports: brute-force login attempts, the resulting bans, and port scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.analysis.events import (
    KERNEL_IDENT,
    ban_events,
    failed_passwords,
    login_attempts,
)
from logweir.functions.aggregates import sketch_salt
from logweir.functions.times import MINUTE, seconds_between, shard_date, add_seconds
from logweir.operators.filters import filter_without_pushdown, filter_not_null
from logweir.operators.ordered import (
    add_running_aggregate,
    time_block,
    add_trailing_sum,
    add_lag_lead,
)
from logweir.scratch import materialize

SOURCE_SUMMARY_SCHEMA = "shard STRING, failures BIGINT, sources BINARY"
# 2^15 HLL registers: at most 32 kB per summary, with a standard error of about 0.6%.
SKETCH_BITS = 15


def failed_logins_by_source(history: DataFrame) -> DataFrame:
    """Aggregate failed password attempts across the fleet by source address."""
    failures = failed_passwords(history)
    return failures.groupBy("source").agg(
        F.count("*").alias("failures"),
        F.count_if("is_invalid_user").alias("invalid_user_failures"),
        F.count_distinct("user_name").alias("user_count"),
        F.count_distinct("host").alias("host_count"),
        F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"),
    )


def logins_after_failures(
    history: DataFrame, lookback_seconds: int = 10 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Return logins with at least `min_failures` failures for the same source and host in the lookback window."""
    attempts = login_attempts(filter_not_null(history, "host", "time_stamp"))
    accepted_user = F.when(F.col("is_accepted"), F.col("user_name")).alias("user_name")
    failure_counts = attempts.groupBy(
        "host", "source", "time_stamp", accepted_user
    ).agg(F.count_if(~F.col("is_accepted")).alias("weight"))
    rolling_counts = add_trailing_sum(
        failure_counts,
        ["host", "source"],
        "time_stamp",
        "weight",
        lookback_seconds,
        "failures",
    )
    return rolling_counts.filter(
        F.col("user_name").isNotNull() & (F.col("failures") >= min_failures)
    ).select(
        "host", F.col("time_stamp").alias("login_at"), "user_name", "source", "failures"
    )


def ban_intervals(history: DataFrame) -> DataFrame:
    """Return each ban, with an end time if the next event for its host, jail and source is an unban."""
    keys = ["host", "jail", "source"]
    order_cols = ["time_stamp", "is_ban"]
    events = (
        ban_events(filter_not_null(history, "host", "time_stamp"))
        .select(*keys, *order_cols)
        .distinct()
    )
    events_with_next = add_lag_lead(
        events,
        keys,
        order_cols,
        [time_block("time_stamp")],
        F.struct(*order_cols),
        {"next": 1},
    )
    unbanned_at = F.when(~F.col("next.is_ban"), F.col("next.time_stamp"))
    return events_with_next.filter("is_ban").select(
        *keys,
        F.col("time_stamp").alias("banned_at"),
        unbanned_at.alias("unbanned_at"),
        seconds_between("time_stamp", unbanned_at).alias("ban_seconds"),
    )


def failures_while_banned(
    history: DataFrame, default_ban_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count the failed passwords per source that a fleet-wide ban list would have blocked (`preventable`).

    Ban intervals exclude both endpoints, and a ban with no end time lasts `default_ban_seconds`.
    Uses a sweep line instead of joining bans to failures: each ban increments a running count at its start and
    decrements it at its end, so overlapping bans add no extra cost.
    """
    ban_start = F.timestamp_micros(F.unix_micros("banned_at") + 1)
    ban_end = F.greatest(
        ban_start,
        F.coalesce("unbanned_at", add_seconds("banned_at", default_ban_seconds)),
    )
    boundaries = (
        F.struct(ts.alias("time_stamp"), F.lit(delta).alias("step"))
        for ts, delta in ((ban_start, 1), (ban_end, -1))
    )
    ban_deltas = ban_intervals(history).select("source", F.inline(F.array(*boundaries)))
    failures = failed_passwords(filter_not_null(history, "time_stamp")).withColumn(
        "step", F.lit(0)
    )
    timeline = ban_deltas.union(failures.select(ban_deltas.columns))
    event_counts = timeline.groupBy("source", "time_stamp").agg(
        F.sum("step").alias("change"),
        F.count_if(F.col("step") == 1).alias("bans"),
        F.count_if(F.col("step") == 0).alias("failures"),
    )
    event_counts = materialize(event_counts)
    running_counts = add_running_aggregate(
        event_counts,
        ["source"],
        F.col("time_stamp"),
        time_block("time_stamp"),
        "change",
        F.sum,
        "in_force",
    )
    totals = running_counts.groupBy("source").agg(
        F.sum("bans").alias("bans"),
        F.sum("failures").alias("failures"),
        F.sum(F.when(F.col("in_force") > 0, F.col("failures")).otherwise(0)).alias(
            "preventable"
        ),
    )
    return totals.filter((F.col("bans") > 0) & (F.col("failures") > 0))


def port_scans(history: DataFrame, min_targets: int = 10) -> DataFrame:
    """Return each source and hour with at least `min_targets` distinct (host, port) targets in firewall messages."""
    padded_message = F.concat(F.lit(" "), "message", F.lit(" "))
    kernel_rows = filter_not_null(history, "host", "time_stamp").filter(
        F.col("ident") == KERNEL_IDENT
    )
    probes = kernel_rows.select(
        F.regexp_extract(padded_message, " SRC=([^ ]+)", 1).alias("source"),
        F.date_trunc("hour", "time_stamp").alias("hour_start"),
        "host",
        F.regexp_extract(padded_message, " DPT=([0-9]{1,5}) ", 1)
        .try_cast("int")
        .alias("port"),
    )
    targets = filter_without_pushdown(
        probes, (F.col("source") != "") & F.col("port").isNotNull()
    ).distinct()
    scans = targets.groupBy("source", "hour_start").agg(
        F.count("*").alias("target_count"),
        F.count_distinct("host").alias("host_count"),
        F.count_distinct("port").alias("port_count"),
    )
    return scans.filter(F.col("target_count") >= min_targets)


def summarise_sources(history: DataFrame) -> DataFrame:
    """Build a `SOURCE_SUMMARY_SCHEMA` row per shard: the failed password count and an HLL sketch of the sources."""
    salted_failures = failed_passwords(history).withColumn("lane", sketch_salt())
    partial_sketches = salted_failures.groupBy("shard", "lane").agg(
        F.count("*").alias("failures"),
        F.hll_sketch_agg("source", SKETCH_BITS).alias("sources"),
    )
    return partial_sketches.groupBy("shard").agg(
        F.sum("failures").alias("failures"), F.hll_union_agg("sources").alias("sources")
    )


def estimate_distinct_sources(summaries: DataFrame) -> DataFrame:
    """Estimate distinct sources per day and per trailing 7-day window, using only the daily summaries."""
    exploded = summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("age") == 0
    estimates = exploded.groupBy(
        F.date_add(shard_date("shard"), "age").alias("day")
    ).agg(
        F.max(F.when(is_same_day, F.col("shard"))).alias("shard"),
        F.sum(F.when(is_same_day, F.col("failures"))).alias("failures"),
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(is_same_day, F.col("sources")))
        ).alias("day_sources"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("week_sources"),
    )
    return filter_not_null(estimates, "shard").drop("day")
