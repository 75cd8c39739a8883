"""Access reports: SSH sessions, privileged commands and host-to-host logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.analysis.attacks import logins_after_failures
from logweir.analysis.events import SSH_IDENT, accepted_logins
from logweir.functions.tags import AUTH_TAG
from logweir.functions.times import seconds_between
from logweir.operators import graphs
from logweir.operators.filters import (
    extract_matching_messages,
    filter_without_pushdown,
    filter_not_null,
)
from logweir.operators.joins import Lookup
from logweir.operators.ordered import time_block, add_lag_lead
from logweir.operators.records import add_parsed_time, syslog_records
from logweir.scratch import materialize

_SESSION_PREFIX = "pam_unix(sshd:session): session "
_SESSION_PATTERN = (
    r"\Apam_unix\(sshd:session\): session (opened|closed) for user ([^ ]+)"
)
_SUDO_PATTERN = r"(?s)\A([^ ]+) : (TTY=)?.*? ; USER=([^ ]+) ; COMMAND=([^ ]+)"


def login_sessions(lines: DataFrame) -> DataFrame:
    """Return each opened SSH session, with an end time if the next event for its machine, pid and user is a close.

    Reads raw lines because the log table does not store the pid.
    """
    candidates = lines.filter(
        (F.col("tag") == AUTH_TAG) & F.col("line").contains(_SESSION_PREFIX)
    )
    records = add_parsed_time(syslog_records(candidates)).withColumns(
        {
            name: F.regexp_extract("message", _SESSION_PATTERN, group)
            for group, name in ((1, "action"), (2, "user_name"))
        }
    )
    is_session_event = (F.col("ident") == SSH_IDENT) & (F.col("action") != "")
    has_required_fields = F.col("pid").isNotNull() & F.col("time_stamp").isNotNull()
    keys = ["source_host", "pid", "user_name"]
    events_with_next = add_lag_lead(
        filter_without_pushdown(records, is_session_event & has_required_fields).select(
            "line_id", *keys, "time_stamp", "action"
        ),
        keys,
        order=["time_stamp", "line_id"],
        # The finer-grained blocks split up duplicate lines, which have the same timestamp.
        blocks=[
            time_block("time_stamp"),
            F.struct("time_stamp", F.shiftright("line_id", 16)),
        ],
        value=F.struct("time_stamp", "action"),
        offsets={"next": 1},
    )
    closed_at = F.when(F.col("next.action") == "closed", F.col("next.time_stamp"))
    return events_with_next.filter(F.col("action") == "opened").select(
        "line_id",
        *keys,
        F.col("time_stamp").alias("opened_at"),
        closed_at.alias("closed_at"),
        seconds_between("time_stamp", closed_at).alias("session_seconds"),
    )


def sudo_audit(history: DataFrame) -> DataFrame:
    """Aggregate sudo attempts and denials by user, target user and program."""
    capture_groups = ["user_name", "terminal", "target_user", "program"]
    commands = extract_matching_messages(
        history.filter(F.col("ident") == "sudo"), _SUDO_PATTERN, capture_groups
    )
    program = F.replace("program", F.lit("\\/"), F.lit("/")).alias("program")
    return commands.groupBy("user_name", "target_user", program).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("terminal") == "").alias("refusals"),
        F.count_distinct("host").alias("host_count"),
        F.max("time_stamp").alias("last_seen"),
    )


def login_hops(history: DataFrame) -> DataFrame:
    """Return `src, dst, at` edges for logins from another fleet host, meaning one that also has logs in `history`."""
    logins = accepted_logins(history).filter(F.col("source") != F.col("host"))
    edges = logins.select(
        F.col("source").alias("src"),
        F.col("host").alias("dst"),
        F.col("time_stamp").alias("at"),
    )
    return Lookup.store(history.select(F.col("host").alias("src")).distinct()).join(
        edges, ["src"], "semi"
    )


def login_components(history: DataFrame) -> DataFrame:
    """Return the connected components of the host-to-host login graph."""
    return graphs.connected_components(login_hops(history)).withColumnRenamed(
        "node", "host"
    )


def lateral_reach(history: DataFrame) -> DataFrame:
    """Return hosts reachable by lateral movement from `logins_after_failures`, with the earliest arrival time."""
    suspicious_logins = logins_after_failures(history)
    entry_points = materialize(
        suspicious_logins.groupBy(F.col("host").alias("node")).agg(
            F.min("login_at").alias("at")
        )
    )
    reachable_hosts = graphs.earliest_arrivals(
        entry_points, filter_not_null(login_hops(history), "at")
    )
    is_entry = F.col("reached_at").eqNullSafe(F.col("at")).alias("is_entry")
    return reachable_hosts.join(entry_points, "node", "left").select(
        F.col("node").alias("host"), "reached_at", is_entry
    )


def jump_host_rank(history: DataFrame) -> DataFrame:
    """Run PageRank on the reversed login graph. The highest-scoring hosts should be hardened first."""
    reversed_edges = login_hops(history).select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    return graphs.page_rank(reversed_edges).withColumnRenamed("node", "host")
