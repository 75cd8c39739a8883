"""Machine health reports: reboots, out-of-memory kills and service crash loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.analysis.events import KERNEL_IDENT
from logweir.functions.tags import KERNEL_TAG
from logweir.functions.times import MINUTE, time_slot
from logweir.operators.filters import (
    extract_matching_messages,
    filter_without_pushdown,
    filter_not_null,
)
from logweir.operators.ordered import sessionize_slots, time_block, add_lag_lead
from logweir.operators.records import add_parsed_time, syslog_records

_UPTIME_PATTERN = r"\A\[ *([0-9]{1,10}\.[0-9]{6})\]"
_OOM_KILL_PATTERN = r"Out of memory: Killed process [0-9]+ \(([^)]+)\)"
_CRASH_PATTERN = r"\Aservice ([^ ]+) exited with status 0*+[1-9][0-9]*\z"


def reboots(lines: DataFrame) -> DataFrame:
    """Detect reboots by finding kernel lines with a lower uptime than the same machine's previous line."""
    records = add_parsed_time(syslog_records(lines.filter(F.col("tag") == KERNEL_TAG)))
    uptime = F.replace(
        F.regexp_extract("message", _UPTIME_PATTERN, 1), F.lit(".")
    ).try_cast("bigint")
    samples = records.select(
        "source_host",
        F.col("time_stamp").alias("seen_at"),
        uptime.alias("uptime_micros"),
    )
    order_cols = ["seen_at", "uptime_micros"]
    samples = filter_without_pushdown(
        samples, F.col("seen_at").isNotNull() & F.col("uptime_micros").isNotNull()
    ).distinct()
    samples_with_previous = add_lag_lead(
        samples,
        ["source_host"],
        order_cols,
        [time_block("seen_at")],
        value=F.struct(*order_cols),
        offsets={"previous": -1},
    )
    return samples_with_previous.filter(
        F.col("uptime_micros") < F.col("previous.uptime_micros")
    ).select(
        "source_host",
        *order_cols,
        *(F.col(f"previous.{name}").alias(f"previous_{name}") for name in order_cols),
    )


def memory_kills(history: DataFrame) -> DataFrame:
    """Count kernel OOM kills by role and program, after deduplicating events."""
    kills = extract_matching_messages(
        history.filter(F.col("ident") == KERNEL_IDENT), _OOM_KILL_PATTERN, ["program"]
    )
    distinct_kills = kills.select(
        "role", "program", "host", "time_stamp", "message"
    ).distinct()
    return distinct_kills.groupBy("role", "program").agg(
        F.count("*").alias("kills"),
        F.count_distinct("host").alias("host_count"),
        F.max("time_stamp").alias("last_kill"),
    )


def crash_loops(
    history: DataFrame, gap_seconds: int = 5 * MINUTE, min_crashes: int = 3
) -> DataFrame:
    """Find runs of at least `min_crashes` crashes per host and service, each within `gap_seconds` of the previous."""
    init_logs = filter_not_null(history, "host", "time_stamp").filter(
        F.col("ident") == "init"
    )
    keys = ["host", "service"]
    crashes = (
        extract_matching_messages(init_logs, _CRASH_PATTERN, ["service"])
        .select(*keys, "time_stamp")
        .distinct()
    )
    slots = crashes.groupBy(*keys, time_slot("time_stamp", gap_seconds)).agg(
        F.min("time_stamp").alias("first"),
        F.max("time_stamp").alias("last"),
        F.count("*").alias("crashes"),
    )
    crash_sessions = (
        sessionize_slots(slots, keys, "first", "last", gap_seconds)
        .groupBy(*keys, F.col("session_start").alias("first_crash"))
        .agg(F.max("last").alias("last_crash"), F.sum("crashes").alias("crashes"))
    )
    return crash_sessions.filter(F.col("crashes") >= min_crashes)
