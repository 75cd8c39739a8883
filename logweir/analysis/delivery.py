"""Message delivery reports: latency, inactivity gaps and payload quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.aggregates import sketch_salt
from logweir.functions.json_values import json_type, extract_key_types, parse_value
from logweir.functions.times import (
    DAY,
    HOUR,
    floor_div,
    seconds_between,
    shard_date,
    add_seconds,
    time_slot,
)
from logweir.operators.filters import filter_without_pushdown
from logweir.operators.ordered import add_running_aggregate
from logweir.operators.percentiles import nearest_rank_percentiles
from logweir.operators.rows import OK, decode_json, format_rows, extract_valid_rows
from logweir.operators.sharding import add_shard_name
from logweir.schemas import LOADED_KEYS
from logweir.scratch import materialize

PERCENTILES = (50, 95, 99)
# About 100 kB per sketch, with a rank error below 0.1% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

_HOST_FIELD_PATTERN = r"""["']host["'] *: *["']([^"']*)["']"""


def shard_status_counts(deliveries: DataFrame) -> DataFrame:
    """Count log rows and rejected payloads per daily shard and service."""
    rows = add_shard_name(format_rows(deliveries, keep=["received_at"]))
    return rows.groupBy("table_name", "ident", "status").agg(
        F.count("*").alias("row_count")
    )


def bad_payloads_by_host(deliveries: DataFrame) -> DataFrame:
    """Count invalid payloads by sending host and error reason, which error rows do not record.

    The host is extracted from the raw text, since even a truncated payload usually contains it; otherwise it is null.
    """
    invalid_payloads = filter_without_pushdown(
        decode_json(deliveries), F.col("status") != OK
    )
    host = F.get(F.regexp_extract_all("payload", F.lit(_HOST_FIELD_PATTERN)), 0).alias(
        "host"
    )
    return invalid_payloads.groupBy(host, "error").agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def payload_key_profile(deliveries: DataFrame) -> DataFrame:
    """Profile schema drift: each top-level key and JSON type, when it was seen, and whether it is `loaded`."""
    parsed = deliveries.withColumn("doc", parse_value(F.col("payload")))
    entries = F.coalesce(
        F.try_variant_get("doc", "$", "map<string, variant>"),
        extract_key_types(F.col("payload")),
    )
    payload_keys = parsed.select(
        "received_at", F.explode(entries).alias("key_name", "value")
    )
    profile = payload_keys.groupBy(
        "key_name", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return profile.withColumn("loaded", F.col("key_name").isin(*LOADED_KEYS))


def delivery_lag(
    deliveries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the min, max and exact nearest-rank percentiles of event-to-loader lag per host."""
    # Wrap the join key in a struct, which is never null, so rows with a null host still match.
    lags = _with_lag_ms(deliveries).withColumn("key", F.struct("host"))
    output_percentiles = {
        "min_ms": 0,
        **{f"p{p}_ms": p for p in percentiles},
        "max_ms": 100,
    }
    return nearest_rank_percentiles(
        lags, "key", "lag_ms", output_percentiles
    ).selectExpr("key.host", "rows AS deliveries", *output_percentiles)


def approx_lag_quantiles(
    deliveries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate fleet-wide lag percentiles per receipt day, using KLL sketches of size `QUANTILE_SKETCH_SIZE`."""
    salted_lags = _with_lag_ms(deliveries).withColumns(
        {"receipt_day": F.to_date("received_at"), "lane": sketch_salt()}
    )
    partial_sketches = salted_lags.groupBy("receipt_day", "lane").agg(
        F.count("*").alias("rows"),
        F.kll_sketch_agg_bigint("lag_ms", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    daily_sketches = partial_sketches.groupBy("receipt_day").agg(
        F.sum("rows").alias("deliveries"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        f"p{p}_ms": F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
        for p in percentiles
    }
    return daily_sketches.withColumns(quantiles).drop("sketch")


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Return redelivery counts and the longest redelivery delay per day of first receipt.

    The longest delay is the minimum `horizon` that `load_without_redeliveries` needs to deduplicate all of them.
    """
    messages = deliveries.groupBy("message_id", F.unhex(F.sha2("payload", 256))).agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    return messages.groupBy(F.to_date("first").alias("receipt_day")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.max(seconds_between("first", "last")).alias("longest_delay_seconds"),
    )


def topic_backlog(deliveries: DataFrame) -> DataFrame:
    """Compute the topic backlog for each hour with traffic, to show when the loader fell behind.

    A message is in the backlog from publication until first receipt. The backlog is sampled at the end of each
    second, so the running sum's cost scales with the time range rather than with message volume.
    """
    second = F.col("second")
    backlog = F.col("backlog")
    traffic = materialize(_traffic_per_second(deliveries))
    deltas = traffic.withColumn("change", F.col("published") - F.col("received"))
    running_backlog = add_running_aggregate(
        deltas, [], second, floor_div(second, DAY), "change", F.sum, "backlog"
    )
    return running_backlog.groupBy(
        F.timestamp_seconds(floor_div(second, HOUR) * HOUR).alias("hour_start")
    ).agg(
        F.sum("published").alias("published"),
        F.sum("received").alias("received"),
        F.max(F.greatest(backlog, backlog - F.col("change"))).alias("peak_backlog"),
        F.max_by(backlog, second).alias("end_backlog"),
        F.max("wait").alias("longest_wait_seconds"),
    )


def host_inactivity_gaps(
    deliveries: DataFrame, min_seconds: int = 12 * HOUR
) -> DataFrame:
    """Find gaps longer than `min_seconds` between consecutive messages from the same host.

    Such a gap cannot fit within a `min_seconds` time slot, so only each slot's first and last message need sorting.
    """
    rows = filter_without_pushdown(
        extract_valid_rows(deliveries, keep=["published_at"]), F.col("host").isNotNull()
    )
    slots = rows.groupBy("host", time_slot("published_at", min_seconds)).agg(
        F.min("published_at").alias("silent_until"), F.max("published_at").alias("last")
    )
    gaps = slots.withColumn(
        "silent_from", F.lag("last").over(Window.partitionBy("host").orderBy("last"))
    )
    return gaps.filter(
        F.col("silent_until") > add_seconds("silent_from", min_seconds)
    ).select(
        "host",
        "silent_from",
        "silent_until",
        seconds_between("silent_from", "silent_until").alias("silent_seconds"),
    )


def late_rows_by_shard(history: DataFrame) -> DataFrame:
    """Return each shard's distribution of rows by days late, which determines how many shards a search must scan."""
    days_late = F.datediff(shard_date("shard"), "event_day").alias("days_late")
    counts = history.groupBy("shard", F.to_date("time_stamp").alias("event_day")).agg(
        F.count("*").alias("row_count")
    )
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("shard"))
    return counts.select("shard", days_late, "row_count", share.alias("share"))


def _traffic_per_second(deliveries: DataFrame) -> DataFrame:
    """Count messages `published` and first `received` per epoch `second`, with the max `wait` of those received."""
    published_at = F.min("published_at")
    first_received_at = F.greatest(published_at, F.min("received_at"))
    messages = deliveries.groupBy("message_id").agg(
        F.array(F.unix_seconds(published_at), F.unix_seconds(first_received_at)).alias(
            "ends"
        ),
        seconds_between(published_at, first_received_at).alias("wait"),
    )
    events = messages.select(F.posexplode("ends").alias("end", "second"), "wait")
    is_receipt = F.col("end") == 1
    return events.groupBy("second").agg(
        F.count_if(~is_receipt).alias("published"),
        F.count_if(is_receipt).alias("received"),
        F.max(F.when(is_receipt, F.col("wait"))).alias("wait"),
    )


def _with_lag_ms(deliveries: DataFrame) -> DataFrame:
    rows = filter_without_pushdown(
        extract_valid_rows(deliveries, keep=["received_at"]),
        F.col("time_stamp").isNotNull(),
    )
    return rows.withColumn(
        "lag_ms",
        floor_div(F.unix_micros("received_at") - F.unix_micros("time_stamp"), 1000),
    )
