"""Source tags and tag pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log files that every machine ships, mapped to their tags.
SYSTEM_LOGS = {
    "/var/log/auth.log": "system.auth",
    "/var/log/fail2ban.log": "system.fail2ban",
    "/var/log/kern.log": "system.kern",
    "/var/log/syslog": "system.syslog",
}
SYSTEM_TAGS = AUTH_TAG, BAN_TAG, KERNEL_TAG, SYSLOG_TAG = tuple(SYSTEM_LOGS.values())


def tag_matches(tag: Column, pattern: Column) -> Column:
    """Check whether the whole tag matches a glob `pattern`, where `**` is any text and `*` any text without a dot."""
    escaped_pattern = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    regex = F.replace(
        F.replace(escaped_pattern, F.lit("**"), F.lit(".{0,}")),
        F.lit("*"),
        F.lit("[^.]*"),
    )
    return F.regexp_like(tag, F.concat(F.lit(r"(?s)\A"), regex, F.lit(r"\z")))
