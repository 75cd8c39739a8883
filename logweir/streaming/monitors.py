"""Streaming monitors for topic volume, malformed payloads, host activity and new message templates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.aggregates import sum_bytes
from logweir.functions.text import mask_numbers
from logweir.functions.times import HOUR, add_seconds
from logweir.learning.templates import Templates
from logweir.operators.filters import filter_without_pushdown
from logweir.operators.joins import Lookup
from logweir.operators.rows import OK, decode_json, format_rows, extract_valid_rows
from logweir.operators.sharding import hash_bucket
from logweir.scratch import materialize
from logweir.sinks.control import FLUSH_INTERVAL, start
from logweir.streaming.state import (
    DAILY,
    each_materialized_batch,
    fold_in,
    get_or_compute_snapshot,
    upsert_summary_stream,
    get_or_create_summary_table,
)

_NEW_TEMPLATE_SCHEMA = (
    "ident STRING, template STRING, row_count BIGINT, first_host STRING, "
    "first_received TIMESTAMP, last_received TIMESTAMP"
)


def track_hourly_volume(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Maintain `row_count` and `message_bytes` per event hour, environment and role in `table`."""
    keys = ["hour_start", "environment", "role"]
    totals = (
        extract_valid_rows(deliveries)
        .withColumn("hour_start", F.date_trunc("hour", "time_stamp"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"), sum_bytes("message").alias("message_bytes")
        )
    )
    return upsert_summary_stream(
        totals, keys, DAILY.of("hour_start"), table, checkpoint, interval
    )


def watch_bad_payloads(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    min_bad: int = 3,
    min_percent: int = 10,
) -> StreamingQuery:
    """Count `deliveries` and `bad_payloads` per sliding window over `received_at` to detect a broken publisher.

    `alert` is set when at least `min_bad` payloads, and at least `min_percent` percent of the window, failed to load.
    """
    bad_count = F.col("bad_payloads")
    totals = (
        decode_json(deliveries)
        .select("received_at", (F.col("status") != OK).alias("is_bad"))
        .groupBy(F.window("received_at", length, slide)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("deliveries"), F.count_if("is_bad").alias("bad_payloads")
        )
        .withColumn(
            "alert",
            (bad_count >= min_bad)
            & (100 * bad_count >= min_percent * F.col("deliveries")),
        )
    )
    return upsert_summary_stream(
        totals, ["window_start"], DAILY.of("window_start"), table, checkpoint, interval
    )


def track_hosts(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    buckets: int = 128,
) -> StreamingQuery:
    """Maintain one row per host in `table`, with its `row_count` and the time and values of its latest delivery.

    Deliveries without a host are grouped under a null host so that they still advance the stream's latest timestamp.
    Read the table through `flag_quiet_hosts`. Each batch rewrites the hash buckets containing its hosts, so use more
    `buckets` for a larger fleet. The bucket count is fixed once the table is created.
    """
    rows = format_rows(deliveries, keep=["received_at", "delivery_id"])
    latest = F.max(F.struct("received_at", "delivery_id", "environment", "role"))
    totals = rows.groupBy(
        F.when(F.col("status") == OK, F.col("host")).alias("host")
    ).agg(
        latest["received_at"].alias("last_received"),
        latest["environment"].alias("environment"),
        latest["role"].alias("role"),
        F.count("*").alias("row_count"),
    )
    return upsert_summary_stream(
        totals, ["host"], hash_bucket("host", buckets), table, checkpoint, interval
    )


def flag_quiet_hosts(hosts: DataFrame, quiet_seconds: int = 12 * HOUR) -> DataFrame:
    """Flag hosts in the `track_hosts` table as `quiet` if they lag the latest delivery by over `quiet_seconds`."""
    max_received = hosts.agg(F.max("last_received")).scalar()
    is_quiet = add_seconds("last_received", quiet_seconds) < max_received
    return (
        hosts.filter(F.col("host").isNotNull())
        .withColumn("quiet", is_quiet)
        .drop("bucket")
    )


def watch_new_templates(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    *,
    history: DataFrame,
) -> StreamingQuery:
    """Maintain one row in `table` per service and message template not seen in the `history` log rows.

    Messages are matched against templates learned from `history`, so a new user name or path is not a new template.
    The model is trained on the first run and reused on restarts. New templates are stored with numeric tokens masked.
    """
    spark = deliveries.sparkSession
    model = Templates(
        get_or_compute_snapshot(
            spark, checkpoint, "templates", lambda: Templates.learn(history).rules
        )
    )
    template_key = F.struct(
        "ident", mask_numbers(F.col("template")).alias("template")
    ).alias("kind")
    history_keys = get_or_compute_snapshot(
        spark,
        checkpoint,
        "kinds",
        lambda: model.assign(history).select(template_key).distinct(),
    )
    known_templates = Lookup.measure(history_keys)
    target = get_or_create_summary_table(spark, table, _NEW_TEMPLATE_SCHEMA)

    def aggregate_by_template(occurrences: DataFrame) -> DataFrame:
        first_seen = F.min(F.struct("first_received", "first_host"))
        totals = occurrences.groupBy("ident", "template").agg(
            F.sum("row_count").alias("row_count"),
            *(
                first_seen[name].alias(name)
                for name in ("first_host", "first_received")
            ),
            F.max("last_received").alias("last_received"),
        )
        return totals.withColumn("bucket", hash_bucket("template"))

    def upsert_new_templates(batch: DataFrame, write_id: str) -> None:
        unmatched = known_templates.join_stored(
            model.assign(batch).withColumn("kind", template_key), ["kind"], "anti"
        )
        time_cols = dict.fromkeys(
            ("first_received", "last_received"), F.col("received_at")
        )
        summary_cols = {
            "template": mask_numbers(F.col("message")),
            "row_count": F.lit(1),
            "first_host": F.col("host"),
        }
        fold_in(
            target,
            aggregate_by_template,
            materialize(
                aggregate_by_template(unmatched.withColumns(summary_cols | time_cols))
            ),
            write_id,
        )

    rows = filter_without_pushdown(
        extract_valid_rows(deliveries, keep=["received_at"]),
        F.col("message").isNotNull(),
    )
    projected = rows.select("received_at", "time_stamp", "host", "ident", "message")
    return start(
        each_materialized_batch(projected, upsert_new_templates), checkpoint, interval
    )
