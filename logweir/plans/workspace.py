"""A per-run directory and database that isolate runs from each other and from production tables."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from logweir.schemas import LOG_ROW_SCHEMA
from logweir.scratch import new_scratch_path
from logweir.sinks.log_tables import Shards
from logweir.sinks.tables import Table, ensure_database, ensure_table
from logweir.sources.tables import read_table, table_path
from logweir.sources.topic import Topic


class Workspace:
    """An isolated, initially empty workspace in the cluster's shared directory."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._root = new_scratch_path(spark, "run")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def checkpoint(self, job_name: str) -> str:
        return self.path(f"positions/{job_name}")

    @cached_property
    def database(self) -> str:
        """The name of the run's database, which is created on first use."""
        name = f"logs_{uuid.uuid4().hex}"
        ensure_database(self.spark, name, self.path("logs"))
        return name

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table(
        self,
        name: str = "daily",
        schema: str = LOG_ROW_SCHEMA,
        partition_by: str | None = None,
    ) -> Table:
        return ensure_table(self.spark, self.table_name(name), schema, partition_by)

    def shards(self, layout: str = "partitions") -> Shards:
        return Shards(self.spark, self.database, layout=layout)

    def stored_history(self, data_dir: str) -> Table:
        """Load `log_history` from `data_dir` into a workspace table partitioned by shard, and return the table."""
        table = self.shards().partitioned_table()
        table.replace(read_table(self.spark, data_dir, "log_history"))
        return table


def recorded_topic(data_dir: str) -> Topic:
    """Return a topic backed by the `topic_messages` table in `data_dir`."""
    return Topic(table_path(data_dir, "topic_messages"), "parquet")
