"""Plans that run each maintenance job on a fresh copy of the tables it modifies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.maintenance import backfill, corrections, machines, shards
from logweir.plans.loading import ARCHIVED_LINES_SQL, HISTORY_SQL
from logweir.plans.payloads import (
    LOG_COLUMNS_SQL,
    decoded_sql,
    escaped_sql,
    formatted_sql,
)
from logweir.plans.workspace import Workspace, recorded_topic
from logweir.schemas import (
    LOADED_KEYS,
    LOG_COLUMNS,
    MACHINE_FIELDS,
    TEXT_COLUMNS,
    TEXT_KEYS,
)
from logweir.sinks.control import supervise
from logweir.sinks.tables import ensure_table
from logweir.sources.tables import read_table, table_path
from logweir.sources.topic import Topic, read_messages
from logweir.streaming.loader import archive_logs

IS_ERROR_ROW_SQL = """
coalesce(ident = 'Exception' AND host IN ('Exception', 'ParseException') AND time_stamp IS NULL, false)
"""


def unescape_sql(expr: str) -> str:
    """Build SQL that unescapes `expr`. A sequence is decoded only if re-escaping it yields the same sequence."""
    decoded = """try(('"' || piece || '"') ->> '$')"""
    return rf"""array_to_string(list_transform(
        regexp_extract_all({expr}, '(?s)\\u[0-9A-F]{{4}}|\\.?|[^\\]+'),
        lambda piece: CASE WHEN piece[1] <> '\' THEN piece WHEN {escaped_sql(decoded)} = piece THEN {decoded}
                           ELSE piece END), '')"""


def upsert_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the machine lookup table, upsert the configuration changes, and return the current machines."""
    table = machines.ensure_machine_table(
        spark, Workspace(spark).table_name("machines")
    )
    machines.seed_machines(table, read_table(spark, data_dir, "machines"))
    machines.merge_machine_changes(
        table, read_table(spark, data_dir, "machine_changes")
    )
    return machines.read_current_machines(table)


CURRENT_MACHINES_SQL = """
SELECT source_host, host, environment, role, time_zone, changed_at AT TIME ZONE 'UTC' AS changed_at
FROM machine_changes c
QUALIFY row_number() OVER (PARTITION BY source_host ORDER BY c.changed_at DESC, change_id DESC) = 1
    AND NOT retired
UNION ALL BY NAME
SELECT * FROM machines ANTI JOIN machine_changes USING (source_host)
"""


def machine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each machine's configuration with its validity interval (SCD Type 2)."""
    return machines.build_machine_history(
        *(read_table(spark, data_dir, name) for name in ("machines", "machine_changes"))
    )


MACHINE_PERIODS_SQL = """
WITH versions AS (
    SELECT *, changed_at AT TIME ZONE 'UTC' AS valid_from FROM machine_changes
    QUALIFY row_number() OVER (PARTITION BY source_host, changed_at ORDER BY change_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, false AS retired FROM machines
)
SELECT source_host, valid_from,
       lead(valid_from) OVER (PARTITION BY source_host ORDER BY valid_from NULLS FIRST) AS valid_until,
       change_id, host, environment, role, time_zone
FROM versions QUALIFY NOT retired
"""


def collect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the copied system logs, plain or compressed, into a table of lines with their byte offsets."""
    workspace = Workspace(spark)
    files = read_table(spark, data_dir, "log_files")
    tables_dir = workspace.path("tables")
    backfill.ingest_log_lines(
        files, table_path(tables_dir, "log_lines"), workspace.path("rejects")
    )
    return read_table(spark, tables_dir, "log_lines")


def backfill_whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty log table from the segments of every source.

    Reassembles stack traces, handles dated lines and corrects event timestamps.
    """
    table = Workspace(spark).shards().partitioned_table()
    lines, lookup, changes = (
        read_table(spark, data_dir, name)
        for name in ("log_lines", "machines", "machine_changes")
    )
    backfill.backfill_multiline_records(lines, lookup, changes, table)
    return table.read().select("shard", *LOG_COLUMNS)


def backfill_rotated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty log table from rotated and compressed system logs, sharded by event day."""
    workspace = Workspace(spark)
    table = workspace.shards().partitioned_table()
    files, lookup = (
        read_table(spark, data_dir, name) for name in ("log_files", "machines")
    )
    backfill.backfill_rotated_files(files, lookup, table, workspace.path("rejects"))
    return table.read().select("shard", *LOG_COLUMNS)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, then rebuild the log table from the archive alone."""
    workspace = Workspace(spark)
    archive_dir = workspace.path("archive")
    table = workspace.table()
    supervise(
        archive_logs(
            spark,
            recorded_topic(data_dir),
            archive_dir,
            workspace.checkpoint("archiver"),
            interval=None,
        )
    )
    backfill.replay_archive(archive_dir, table)
    return table.read()


REPLAYED_ROWS_SQL = f"""
SELECT {LOG_COLUMNS_SQL} FROM ({formatted_sql(f"SELECT value AS payload FROM ({ARCHIVED_LINES_SQL})")})
"""


def republish_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape the log history, republish it as messages, and read the topic back."""
    topic = Topic(Workspace(spark).path("topic"))
    backfill.republish_log_rows(read_table(spark, data_dir, "log_history"), topic)
    return read_messages(spark, topic.location, LOADED_KEYS)


REPUBLISHED_MESSAGES_SQL = f"""
SELECT strftime(time_stamp, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS parsed_time,
       {", ".join(f"{unescape_sql(column)} AS {key}" for key, column in TEXT_KEYS.items())}
FROM ({HISTORY_SQL}) WHERE NOT {IS_ERROR_ROW_SQL}
"""


def repair_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess payloads rejected only for a number or boolean in a text field, and return the updated history."""
    table = Workspace(spark).stored_history(data_dir)
    corrections.repair_error_rows(table)
    return table.read().select("shard", *LOG_COLUMNS)


REPAIRED_HISTORY_SQL = rf"""
WITH history AS ({HISTORY_SQL}), judged AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AND list_bool_and(list_transform(
        list_transform({list(TEXT_KEYS)}, lambda name: list_position(keys, name)),
        lambda i: i IS NULL OR types[i] IN ('VARCHAR', 'NULL', 'BOOLEAN')
               OR types[i] IN ('BIGINT', 'UBIGINT') AND regexp_full_match(texts[i], '-?\d{{1,18}}'))) AS repairable
    FROM ({decoded_sql(f"SELECT shard, history AS old, message AS payload FROM history WHERE {IS_ERROR_ROW_SQL}")})
)
SELECT * FROM history WHERE NOT {IS_ERROR_ROW_SQL}
UNION ALL SELECT old.* FROM judged WHERE NOT repairable
UNION ALL SELECT shard, time_stamp, {", ".join(map(escaped_sql, TEXT_COLUMNS))} FROM judged WHERE repairable
"""


def backfill_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich rows loaded before their machine was configured, and return the updated history."""
    table = Workspace(spark).stored_history(data_dir)
    corrections.backfill_enrichment(table, read_table(spark, data_dir, "machines"))
    return table.read().select("shard", *LOG_COLUMNS)


ENRICHED_HISTORY_SQL = f"""
WITH history AS (
    SELECT *, CASE WHEN environment IS NULL AND role IS NULL AND NOT {IS_ERROR_ROW_SQL} THEN host END AS bare_host
    FROM ({HISTORY_SQL})
)
SELECT h.* EXCLUDE (bare_host) REPLACE (
    {", ".join(f"coalesce({escaped_sql('m.' + name)}, h.{name}) AS {name}" for name in MACHINE_FIELDS)})
FROM history h LEFT JOIN machines m ON m.source_host = h.bare_host
"""


def reshard_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log history so that late-arriving rows are stored in the shard for their event day."""
    table = Workspace(spark).table(
        "by_event_day", shards.RESHARDED_ROW_SCHEMA, "event_shard"
    )
    shards.reshard_by_event_day(read_table(spark, data_dir, "log_history"), table)
    return table.read().select("event_shard", "shard", *LOG_COLUMNS)


RESHARDED_HISTORY_SQL = f"""
SELECT CASE WHEN strptime(shard, '%Y%m%d')::DATE - time_stamp::DATE BETWEEN -1 AND 7
            THEN strftime(time_stamp, '%Y%m%d') ELSE shard END AS event_shard, *
FROM ({HISTORY_SQL})
"""


def expire_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 14-day retention policy, and count each shard's rows in the table and in cold storage."""
    workspace = Workspace(spark)
    table = workspace.stored_history(data_dir)
    cold_table = ensure_table(
        spark,
        workspace.table_name("cold"),
        partition_by="shard",
        location=workspace.path("cold"),
    )
    shards.expire_shards(table, cold_table)
    retained, expired = (
        tier.read().select("shard", F.lit(tier is cold_table).alias("is_cold"))
        for tier in (table, cold_table)
    )
    counts = F.count_if(~F.col("is_cold")).alias("kept_rows"), F.count_if(
        "is_cold"
    ).alias("cold_rows")
    return retained.union(expired).groupBy("shard").agg(*counts)


RETAINED_SHARDS_SQL = """
WITH sizes AS (SELECT shard, strptime(shard, '%Y%m%d')::DATE AS day, count(*) AS n FROM log_history GROUP BY ALL)
SELECT shard, CASE WHEN day > max(day) OVER () - 14 THEN n ELSE 0 END AS kept_rows, n - kept_rows AS cold_rows
FROM sizes
"""
