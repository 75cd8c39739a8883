"""Event parsers shared by several reports. Patterns match the message text in its stored, escaped form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.filters import extract_matching_messages

SSH_IDENT = "sshd"
BAN_IDENT = "fail2ban.actions"
KERNEL_IDENT = "kernel"

# Substrings present in every failed password message and every ban message, respectively.
FAILURE_PHRASE = "Failed password for "
BAN_PHRASE = "] Ban "

_FAILED_PATTERN = f"{FAILURE_PHRASE}(invalid user )?"
_ACCEPTED_PATTERN = "Accepted [^ ]+ for "
_USER_AND_SOURCE_PATTERN = "([^ ]+) from ([^ ]+) port "
_BAN_PATTERN = r"\A[^ ]+ \[([^ ]+)\] (Ban|Unban) ([^ ]+)\z"


def failed_passwords(logs: DataFrame) -> DataFrame:
    """Extract failed SSH password attempts, with `user_name`, `source`, and `is_invalid_user` for unknown accounts."""
    ssh_logs = logs.filter(F.col("ident") == SSH_IDENT)
    failures = extract_matching_messages(
        ssh_logs,
        rf"\A{_FAILED_PATTERN}{_USER_AND_SOURCE_PATTERN}",
        ["_invalid", "user_name", "source"],
    )
    return failures.withColumn("is_invalid_user", F.col("_invalid") != "").drop(
        "_invalid"
    )


def accepted_logins(logs: DataFrame) -> DataFrame:
    """Extract successful SSH logins, with `user_name` and `source`."""
    ssh_logs = logs.filter(F.col("ident") == SSH_IDENT)
    return extract_matching_messages(
        ssh_logs,
        rf"\A{_ACCEPTED_PATTERN}{_USER_AND_SOURCE_PATTERN}",
        ["user_name", "source"],
    )


def login_attempts(logs: DataFrame) -> DataFrame:
    """Extract `failed_passwords` and `accepted_logins` in a single pass, distinguished by `is_accepted`."""
    pattern = rf"\A(?:{_ACCEPTED_PATTERN}|{_FAILED_PATTERN}){_USER_AND_SOURCE_PATTERN}"
    attempts = extract_matching_messages(
        logs.filter(F.col("ident") == SSH_IDENT),
        pattern,
        ["_invalid", "user_name", "source"],
    )
    return attempts.withColumn(
        "is_accepted", F.col("message").startswith("Accepted")
    ).drop("_invalid")


def ban_events(logs: DataFrame) -> DataFrame:
    """Extract fail2ban ban and unban events, with `jail`, `source` and `is_ban`."""
    events = extract_matching_messages(
        logs.filter(F.col("ident") == BAN_IDENT),
        _BAN_PATTERN,
        ["jail", "_action", "source"],
    )
    return events.withColumn("is_ban", F.col("_action") == "Ban").drop("_action")
