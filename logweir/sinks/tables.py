"""Parquet tables in the session catalog, with idempotent, non-destructive writes.

An append is staged under `_appends/` and its files are then moved into the table. A rewrite goes to a new
directory under `_versions/`, and the partition locations in the catalog are then updated one at a time. An
interrupted rewrite therefore leaves each partition with either its old rows or its new ones. Any Spark SQL
client can read these tables.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.folders import ScratchDirectory, HadoopPath
from logweir.schemas import LOG_ROW_SCHEMA
from logweir.session import configure
from logweir.sinks.staging import list_completed_writes, move_files, stage_once

# Number of its own superseded versions that a long-running writer retains for in-flight queries.
SUPERSEDED_VERSIONS_KEPT = 30


class ConcurrentWriteError(RuntimeError):
    """Raised when partitions are modified during a rewrite. The rewrite is not applied; rerun the job."""


def validate_name(name: str) -> str:
    """Return `name` if it is a valid database, table or partition name; otherwise raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")
    return name


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> HadoopPath:
    """Create `[catalog.]database` if it does not exist, and return its location."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )
    return HadoopPath.of(
        spark, spark.catalog.getDatabase(_quote_identifier(name)).locationUri
    )


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: str = LOG_ROW_SCHEMA,
    partition_by: str | None = None,
    location: str | None = None,
) -> Table:
    """Return `[catalog.]database.table`, creating the table and its database if they do not exist.

    An existing table must have the columns of `schema` followed by the string column `partition_by`. If only the
    catalog entry is missing, as in a new session without a metastore, the existing data is registered again.
    """
    database, _, short_name = name.rpartition(".")
    columns_ddl = (
        f"{schema}, {validate_name(partition_by)} STRING" if partition_by else schema
    )
    is_new = not configure(spark).catalog.tableExists(_quote_identifier(name))
    if is_new:
        default_dir = ensure_database(spark, database) / short_name.lower()
        table_dir = (
            HadoopPath.of(spark, location) if location else default_dir
        ).make_folder()
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({columns_ddl}) "
            f"USING parquet {partition_clause} LOCATION {_quote_literal(table_dir)}"
        )
    table = Table(spark, name)
    expected_schema = StructType.fromDDL(columns_ddl).simpleString()
    if (
        table.schema.simpleString() != expected_schema
        or table.partition_by != partition_by
    ):
        raise ValueError(
            f"{name} exists with other columns or another partitioning than ({columns_ddl})"
        )
    if is_new and partition_by:
        table.attach_stored_partitions()
    return table


class Table:
    """An existing Parquet table with at most one partition column."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = configure(spark)
        self.name = name
        self._sql_name = _quote_identifier(name)
        metadata = self._describe()
        partition_columns = metadata.get("partition_columns") or [None]
        if (
            metadata.get("provider", "").lower() != "parquet"
            or len(partition_columns) > 1
        ):
            raise ValueError(
                f"{name} must be a Parquet table with at most one partition column"
            )
        self.partition_by: str | None = partition_columns[0]
        self.location = HadoopPath.of(spark, metadata["location"])
        self.schema = self.read().schema
        self._is_external = metadata["type"] == "EXTERNAL"
        self._own_versions: dict[ScratchDirectory, set[str]] = {}
        self._superseded: deque[ScratchDirectory] = deque()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `partitions`."""
        df = self.spark.table(self._sql_name)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by).isin(list(partitions)))
        )

    def partitions(self) -> list[str]:
        """Return the sorted partition values registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        return sorted(row.partition.partition("=")[2] for row in partition_rows)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `df`."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def files_of(self, partitions: Sequence[str]) -> set[str]:
        """Return the current data files of `partitions`."""
        if not partitions:
            return set()
        self._refresh()
        return set(self.read(partitions).inputFiles())

    def append(self, df: DataFrame, write_id: str | None = None) -> HadoopPath:
        """Append `df`, creating partitions on demand. Retrying a `write_id` only completes the original write.

        Returns the emptied staging directory, which serves as the commit marker.
        """
        staging_root = self.location / "_appends"
        df = df.select(self.schema.names)
        staging_dir = stage_once(
            df, staging_root, write_id or uuid.uuid4().hex, self.partition_by
        )
        self.take_files(staging_dir)
        return staging_dir

    def take_files(self, staging_dir: HadoopPath) -> None:
        """Move any remaining files from `staging_dir` into the table. Both must have the same partitioning."""
        if self.partition_by is None:
            move_files({staging_dir: self.location})
        else:
            sources = self._partition_folders(staging_dir)
            registered = set(self.partitions())
            new_dirs = self._new_partition_folders(sources.keys() - registered)
            move_files(
                {
                    source: new_dirs.get(value) or self._location_of(value)
                    for value, source in sources.items()
                }
            )
            self._point_at(new_dirs)
        self._refresh()

    def replace(
        self, df: DataFrame, partitions: Sequence[str] = (), write_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, and those listed in `partitions`, with the rows of `df`.

        `df` may be derived from `partitions`: if they are modified concurrently, nothing is overwritten.
        Retrying with the same `write_id` only completes the original write.
        """
        if self.partition_by is None:
            raise ValueError(f"{self.name} has no partitions to rewrite")
        if not self._is_external:
            raise ValueError(
                f"{self.name} is a managed table, whose files Spark would delete on a rewrite"
            )
        files_before = self.files_of(partitions)

        def prepare_commit(version_dir: HadoopPath) -> None:
            if self.files_of(partitions) != files_before:
                raise ConcurrentWriteError(
                    f"{self.name} was written to during a rewrite"
                )
            for empty_partition in (
                set(partitions) - self._partition_folders(version_dir).keys()
            ):
                self._make_partition_folder(version_dir, empty_partition)

        versions_root = self.location / "_versions"
        df = df.select(self.schema.names)
        version_dir = stage_once(
            df,
            versions_root,
            write_id or uuid.uuid4().hex,
            self.partition_by,
            prepare_commit,
        )
        partition_dirs = self._partition_folders(version_dir)
        self._point_at(partition_dirs)
        self._refresh()
        self._retire_own_versions(version_dir, set(partition_dirs))

    def release(self, partitions: Sequence[str]) -> None:
        """Drop `partitions` from the table without deleting their files; see `unused_folders`."""
        self.replace(self.read().limit(0), partitions)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], write_id: str | None = None
    ) -> None:
        """Upsert `changes` on `keys`, rewriting only the affected partitions.

        The keys must determine the partition and are compared with null-safe equality. `changes` is read three times.
        """
        affected_partitions = self.partitions_of(changes)
        if affected_partitions:
            join_cond = [
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            ]
            unchanged_df = (
                self.read(affected_partitions)
                .alias("old")
                .join(changes.alias("new"), join_cond, "left_anti")
            )
            merged_df = unchanged_df.unionByName(changes.select(self.schema.names))
            self.replace(
                merged_df.hint("rebalance", self.partition_by),
                affected_partitions,
                write_id,
            )

    def attach_stored_partitions(self) -> None:
        """Register the latest stored directory of each partition in the catalog."""
        self._point_at(self._stored_partitions())

    def recover(self, partitions: Sequence[str]) -> None:
        """Recover `partitions` so that data from other sessions or interrupted appends is visible to readers."""
        unregistered = set(partitions) - set(self.partitions())
        self._point_at(
            {
                value: path
                for value, path in self._stored_partitions().items()
                if value in unregistered
            }
        )
        self._refresh()

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or dropped partitions that the table no longer references."""
        # After an interrupted rewrite, the catalog may still reference an older version's directory.
        referenced_dirs = [
            *self._stored_partitions().values(),
            *map(self._location_of, self.partitions()),
        ]
        all_dirs = (
            path
            for root in self._generations()
            for path in self._partition_folders(root).values()
        )
        return sorted(set(map(str, all_dirs)) - set(map(str, referenced_dirs)))

    def _generations(self) -> list[HadoopPath]:
        return [self.location, *list_completed_writes(self.location / "_versions")]

    def _stored_partitions(self) -> dict[str, HadoopPath]:
        latest_dirs: dict[str, HadoopPath] = {}
        for root in self._generations():
            latest_dirs |= self._partition_folders(root)
        return latest_dirs

    def _new_partition_folders(self, values: set[str]) -> dict[str, HadoopPath]:
        """Return directories for new partitions. A dropped partition must not reuse the one holding its old rows."""
        latest_dirs = self._stored_partitions() if values else {}
        return {
            value: latest_dirs.get(value)
            or self._make_partition_folder(self.location, value)
            for value in values
        }

    def _make_partition_folder(self, root: HadoopPath, value: str) -> HadoopPath:
        return (root / f"{self.partition_by}={validate_name(value)}").make_folder()

    def _partition_folders(self, root: HadoopPath) -> dict[str, HadoopPath]:
        return _list_partition_folders(root, self.partition_by)

    def _point_at(self, partition_dirs: Mapping[str, HadoopPath]) -> None:
        """Set each partition's location in the catalog, or drop the partition if its directory is empty."""
        registered = set(self.partitions()) if partition_dirs else set()
        locations = {
            value: _quote_literal(path)
            for value, path in partition_dirs.items()
            if path.children()
        }
        if to_add := sorted(locations.keys() - registered):
            self._alter(
                "ADD IF NOT EXISTS "
                + " ".join(f"{self._spec(v)} LOCATION {locations[v]}" for v in to_add)
            )
        for value in sorted(locations.keys() & registered):
            self._alter(f"{self._spec(value)} SET LOCATION {locations[value]}")
        if to_drop := sorted(registered & partition_dirs.keys() - locations.keys()):
            self._alter("DROP IF EXISTS " + ", ".join(map(self._spec, to_drop)))

    def _retire_own_versions(
        self, latest_version: HadoopPath, replaced_partitions: set[str]
    ) -> None:
        """Delete this instance's superseded versions beyond the retention limit, so streams do not accumulate them."""
        for version, active_partitions in list(self._own_versions.items()):
            active_partitions -= replaced_partitions
            if not active_partitions:
                del self._own_versions[version]
                self._superseded.append(version)
        if isinstance(latest_version, ScratchDirectory):
            self._own_versions[latest_version] = replaced_partitions
        while len(self._superseded) > SUPERSEDED_VERSIONS_KEPT:
            self._superseded.popleft().discard()

    def _location_of(self, value: str) -> HadoopPath:
        return HadoopPath.of(self.spark, self._describe(self._spec(value))["location"])

    def _spec(self, value: str) -> str:
        return f"PARTITION ({self.partition_by} = '{validate_name(value)}')"

    def _describe(self, spec: str = "") -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self._sql_name} {spec} AS JSON"
            ).collect()[0][0]
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {clause}")

    def _refresh(self) -> None:
        self.spark.catalog.refreshTable(self._sql_name)


def append_to_tables(
    df: DataFrame,
    route_col: str,
    get_table: Callable[[str], Table],
    staging_root: HadoopPath,
    write_id: str | None,
) -> HadoopPath:
    """Like `Table.append`, but route each row to the unpartitioned table `get_table(row[route_col])` in one pass."""
    staging_dir = stage_once(df, staging_root, write_id or uuid.uuid4().hex, route_col)
    for value, partition_dir in _list_partition_folders(staging_dir, route_col).items():
        get_table(value).take_files(partition_dir)
    return staging_dir


def _list_partition_folders(
    root: HadoopPath, partition_col: str
) -> dict[str, HadoopPath]:
    prefix = f"{partition_col}="
    partition_dirs = (path for path in root.children() if path.name.startswith(prefix))
    return {
        validate_name(path.name.removeprefix(prefix)): path for path in partition_dirs
    }


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{validate_name(part)}`" for part in name.split("."))


def _quote_literal(text: object) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
