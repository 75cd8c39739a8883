"""Ship, load, maintain and analyse a fleet's system logs with Apache Spark."""

from logweir.session import build_session, configure
from logweir.sinks.control import supervise
from logweir.sinks.log_tables import Shards
from logweir.sinks.tables import Table, ensure_table
from logweir.sources.log_files import system_sources
from logweir.sources.topic import RecordFields, Topic, read_topic
from logweir.streaming.loader import archive_logs, load_logs
from logweir.streaming.shipper import ship_logs

__all__ = [
    "RecordFields",
    "Shards",
    "Table",
    "Topic",
    "archive_logs",
    "build_session",
    "configure",
    "ensure_table",
    "load_logs",
    "read_topic",
    "ship_logs",
    "supervise",
    "system_sources",
]
