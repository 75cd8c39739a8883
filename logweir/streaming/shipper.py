"""Ship log lines to a topic as enriched JSON messages, or write them to one directory per route."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.folders import HadoopPath
from logweir.operators.enrichment import Machines, enrich, parse_lines_with_timestamps
from logweir.operators.records import drop_unmatched, encode_json
from logweir.operators.routing import route_by_tag
from logweir.scratch import temporary_space
from logweir.sinks.control import FLUSH_INTERVAL, foreach_batch, start
from logweir.sinks.staging import append_files
from logweir.sinks.topic import publish_topic
from logweir.sources.log_files import UNLIMITED_FILE_AGE, read_sources
from logweir.sources.topic import Topic

_ROUTED, _UNROUTED = "route-", "unrouted"


def ship_logs(
    spark: SparkSession,
    sources: Mapping[str, str] | DataFrame,
    machines: Machines,
    topic: Topic,
    checkpoint: str,
    *,
    year: int | None = None,
    local_clocks: bool = False,
    dated_lines: bool = False,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Parse, timestamp and enrich log lines, and publish one JSON message per line.

    `sources` is either a mapping from tags to segment directories or a streaming DataFrame of lines. Non-syslog
    lines are dropped and reported per batch as `unmatched_lines`. With `dated_lines`, lines that start with a full
    date, such as those in ban logs, are also published. Timestamps are parsed as UTC, or in each machine's time
    zone with `local_clocks`. Unless `year` is given, the year closest to the file's timestamp is used.
    """
    if local_clocks and not isinstance(machines, DataFrame):
        raise ValueError("local clocks need a machine lookup with a time_zone column")
    lines = (
        sources if isinstance(sources, DataFrame) else stream_sources(spark, sources)
    )
    parsed_df = parse_lines_with_timestamps(
        lines, machines if local_clocks else None, year, dated_lines
    )
    records = drop_unmatched(enrich(parsed_df, machines), "shipping")
    return publish_topic(encode_json(records), topic, checkpoint, interval)


def fan_out(
    lines: DataFrame,
    rules: DataFrame,
    output_dir: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write each line, unchanged, under `<output_dir>/destination=route-<route>` or `destination=unrouted`."""
    destination = F.coalesce(
        F.concat(F.lit(_ROUTED), F.url_encode("route")), F.lit(_UNROUTED)
    ).alias("destination")
    root = HadoopPath.of(lines.sparkSession, output_dir).make_folder()

    def write_batch(batch_df: DataFrame, write_id: str) -> HadoopPath:
        with temporary_space(batch_df.sparkSession):
            routed_df = route_by_tag(batch_df, rules).select(
                *lines.columns, destination
            )
            return append_files(routed_df, root, write_id, "destination")

    return start(foreach_batch(lines, write_batch), checkpoint, interval)


def read_destinations(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the output of `fan_out`: the `schema` columns plus the `route` decoded from the partition value."""
    lines = spark.read.schema(f"{schema}, destination STRING").parquet(output_dir)
    route = F.url_decode(F.substr("destination", F.lit(len(_ROUTED) + 1)))
    return lines.withColumn(
        "route", F.when(F.col("destination") != _UNROUTED, route)
    ).drop("destination")


def stream_sources(
    spark: SparkSession, sources: Mapping[str, str], max_age: str = UNLIMITED_FILE_AGE
) -> DataFrame:
    """Read the sources as a stream, creating directories for those that have not received any logs yet."""
    for source_dir in sources.values():
        is_glob = any(char in source_dir for char in "*?[{")
        if not is_glob:
            HadoopPath.of(spark, source_dir).make_folder()
    return read_sources(spark, sources, streaming=True, max_age=max_age)
