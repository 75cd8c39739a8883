"""Writers that append log rows to a single table or to time-based shards."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.folders import HadoopPath
from logweir.functions.times import DAILY_SUFFIX
from logweir.operators.sharding import filter_shard_names, table_name
from logweir.schemas import LOG_COLUMNS, LOG_ROW_SCHEMA
from logweir.sinks.control import FLUSH_INTERVAL, foreach_batch, start
from logweir.sinks.tables import (
    Table,
    append_to_tables,
    validate_name,
    ensure_database,
    ensure_table,
)

LAYOUTS = ("partitions", "tables")


@dataclass(frozen=True)
class Shards:
    """A set of shards named `<prefix>_<shard>` in `[catalog.]database`.

    In the `partitions` layout, shards are partitions of one table, `sharded_<prefix>`, which supports partition
    pruning and rewrites by maintenance jobs. In the `tables` layout, each shard is a separate catalog table.
    Only names matching the date pattern `suffix` count as shards, so the prefix `daily` ignores `daily_eu_20240101`.

    By default, rows are written without a shuffle, which suits a live batch containing a single shard. With
    `regroup`, rows are first rebalanced by shard, so a replay across many shards writes few files to each.
    """

    spark: SparkSession
    database: str = "logs"
    prefix: str = "daily"
    layout: str = "partitions"
    regroup: bool = False
    suffix: str = DAILY_SUFFIX

    def __post_init__(self) -> None:
        for name in (*self.database.split("."), self.prefix):
            validate_name(name)
        if self.layout not in LAYOUTS:
            raise ValueError(
                f"the layout must be one of {LAYOUTS}, not {self.layout!r}"
            )

    def partitioned_table(self) -> Table:
        """Return the table backing the `partitions` layout, creating it if needed."""
        return ensure_table(
            self.spark, f"{self.database}.sharded_{self.prefix}", partition_by="shard"
        )

    def append(self, df: DataFrame, write_id: str | None = None) -> HadoopPath:
        """Append each log row to the shard named in its `shard` column, creating shards on demand."""
        if self.regroup:
            df = df.hint("rebalance", "shard")
        if self.layout == "partitions":
            return self.partitioned_table().append(df, write_id)
        staging_root = (
            ensure_database(self.spark, self.database) / f"_{self.prefix}_appends"
        )
        return append_to_tables(
            df.select("shard", *LOG_COLUMNS),
            "shard",
            self._table,
            staging_root,
            write_id,
        )

    def read(self) -> DataFrame:
        """Read all shards, returning `table_name` (the shard's full name) and the log columns."""
        return self.between().select(
            table_name(self.prefix, F.col("shard")).alias("table_name"), *LOG_COLUMNS
        )

    def between(self, first: str | None = None, last: str | None = None) -> DataFrame:
        """Read only the shards from `first` to `last` inclusive, returning `shard` and the log columns."""

        def is_in_range(shard: str) -> bool:
            return (first or shard) <= shard <= (last or shard)

        if self.layout == "partitions":
            table = self.partitioned_table()
            df = (
                table.read(filter(is_in_range, table.partitions()))
                if first or last
                else table.read()
            )
        else:
            shards = filter(is_in_range, self.table_shards())
            shard_dfs = (
                self._table(shard).read().withColumn("shard", F.lit(shard))
                for shard in shards
            )
            empty_df = self.spark.createDataFrame(
                [], f"shard STRING, {LOG_ROW_SCHEMA}"
            ).limit(0)
            df = reduce(DataFrame.unionByName, shard_dfs, empty_df)
        return df.select("shard", *LOG_COLUMNS)

    def table_shards(self) -> list[str]:
        """List the shards that have a table, including those from an earlier session's in-memory catalog."""
        db_dir = ensure_database(self.spark, self.database)
        prefix = f"{self.prefix}_".lower()
        names = {
            table.name
            for table in self.spark.catalog.listTables(self.database, f"{prefix}*")
        }
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            names |= {
                child.name
                for child in db_dir.children()
                if child.name.startswith(prefix)
            }
        return filter_shard_names(
            self.spark, sorted(name[len(prefix) :] for name in names), self.suffix
        )

    def _table(self, shard: str) -> Table:
        return ensure_table(self.spark, f"{self.database}.{self.prefix}_{shard}")


def write_table(
    df: DataFrame,
    table: Table,
    checkpoint: str | None = None,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery | None:
    """Append `df` to `table`. Return the started query for a stream, or `None` after a batch write.

    Unlike Spark's file sink, which needs exclusive use of its directory, this allows other writers to the table.
    """
    if df.isStreaming:
        return start(
            foreach_batch(_select_output_columns(df, table.schema.names), table.append),
            checkpoint,
            interval,
        )
    table.append(df)
    return None


def write_sharded(
    df: DataFrame,
    shards: Shards,
    shard_col: Column,
    checkpoint: str | None = None,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery | None:
    """Append each row of a batch or streaming DataFrame to the shard given by `shard_col`."""
    sharded_df = _select_output_columns(
        df.withColumn("shard", shard_col), ["shard", *LOG_COLUMNS]
    )
    if df.isStreaming:
        if shards.layout == "partitions":
            # Fail fast on a schema or partitioning mismatch instead of waiting for the first batch.
            shards.partitioned_table()
        return start(foreach_batch(sharded_df, shards.append), checkpoint, interval)
    shards.append(sharded_df)
    return None


def _select_output_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select `columns`, plus `status` if present, which streams use to report invalid payloads."""
    return df.select(*columns, *({"status"} & set(df.columns) - set(columns)))
