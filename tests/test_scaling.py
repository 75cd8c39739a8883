"""Tests for physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from logweir import Topic, load_logs, supervise
from logweir.maintenance.shards import get_shard_file_stats
from logweir.operators import joins
from logweir.operators.joins import lookup_join
from logweir.plans import (
    health,
    learning,
    maintenance,
    payloads,
    security,
    segments,
    shipping,
    volume,
)
from logweir.session import default_settings
from logweir.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "run",
    [
        payloads.format_rows,
        shipping.parse_syslog,
        shipping.encode_json,
        shipping.add_zoned_time,
        shipping.route_by_tag,
    ],
    ids=lambda run: run.__name__,
)
def test_shipping_and_loading_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, run
):
    assert not re.search(r"\bExchange|Python|InArrow", plan_of(run(spark, sample_dir)))


@pytest.mark.parametrize(
    "run, sql",
    [
        (shipping.route_by_tag, shipping.ROUTES_SQL),
        (shipping.stream_route_fanout, shipping.TEAM_ROUTES_SQL),
        (segments.route_rule_usage, segments.RULE_USAGE_SQL),
    ],
    ids=["route_by_tag", "stream_route_fanout", "route_rule_usage"],
)
def test_many_unmatched_rules_do_not_affect_routing(
    spark, awkward_dir, tmp_path, run, sql
):
    pattern = "if(id % 2 = 0, concat('team', id, '.**'), concat('*.service', id))"
    unmatched_df = spark.range(-30_000, -10_000).selectExpr(
        "id", "'teams'", pattern, "'idle'"
    )
    read_table(spark, awkward_dir, "route_rules").union(unmatched_df).write.parquet(
        str(tmp_path / "route_rules.parquet")
    )
    (tmp_path / "log_lines.parquet").symlink_to(f"{awkward_dir}/log_lines.parquet")
    result_df = run(spark, str(tmp_path))
    if run is segments.route_rule_usage:
        result_df = result_df.filter("route != 'idle' OR fitting_lines > 0")
    assert_matches_sql(result_df, sql, awkward_dir)


def test_routing_avoids_regex_and_merge_sources_scans_table_once(
    spark, sample_dir, plan_of
):
    assert "regexp" not in plan_of(
        shipping.route_by_tag(spark, sample_dir)
    ).lower().replace("rlike", "regexp")
    assert plan_of(shipping.merge_sources(spark, sample_dir)).count("FileScan") == 1


def test_filters_on_log_rows_do_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    df = payloads.format_rows(spark, sample_dir)
    filtered_df = df.filter("status = 'ok' AND host = 'a' AND time_stamp IS NOT NULL")
    assert plan_of(filtered_df).count("from_json") == plan_of(df).count("from_json")


def test_search_prunes_shards_outside_time_range(spark, sample_dir):
    shards = {
        re.search(r"shard=(\d+)", file)[1]
        for file in volume.search_logs(spark, sample_dir).inputFiles()
    }
    assert shards == {f"202312{day:02}" for day in range(8, 22)}


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(security.failed_logins_by_source(spark, sample_dir), "formatted")
    assert "EqualTo(ident,sshd)" in plan
    assert (
        "ReadSchema: struct<time_stamp:timestamp,host:string,ident:string,message:string>"
        in plan
    )


@pytest.mark.parametrize(
    "run",
    [
        segments.join_continuation_lines,
        segments.resolve_repeat_notices,
        health.reboots,
        security.login_sessions,
    ],
    ids=lambda run: run.__name__,
)
def test_blockwise_operators_scan_their_input_once(spark, sample_dir, plan_of, run):
    result_df = run(spark, sample_dir)
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_large_lookup_join_is_salted_to_reduce_skew(spark, plan_of, no_broadcasts):
    df = spark.range(0, 16_000, 1, 16).withColumn("key", F.least("id", F.lit(0)))
    joined_df = lookup_join(
        df,
        spark.range(5).select(F.col("id").alias("key"), F.lit("x").alias("value")),
        ["key"],
    )
    assert "Broadcast" not in plan_of(joined_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [
            row["count"]
            for row in joined_df.filter("value = 'x'")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 16_000 and max(sizes) <= 6_000


def test_very_large_lookup_replicates_only_hot_keys(spark):
    df = spark.range(0, 300_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )
    keys_df = spark.range(300_000).select(F.col("id").cast("int").alias("key"))
    salted_keys = collect_rows(
        keys_df.withColumn("salts", joins.salt_count_by_key(df, ["key"])).filter(
            "salts > 1"
        )
    )
    assert (0, joins.HOT_KEY_ONE_IN) in salted_keys and len(
        salted_keys
    ) <= joins.HOT_KEY_ONE_IN


@pytest.mark.parametrize(
    "how, size",
    [("left", 6000), ("inner", 6000), ("semi", 6000), ("anti", 6000), ("left", 0)],
)
def test_salting_only_hot_keys_matches_plain_join(
    spark, no_broadcasts, monkeypatch, how, size
):
    monkeypatch.setattr(joins, "COPIED_BYTES", 0)
    df = spark.range(0, size, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(400).selectExpr(
        "INT(nullif(id div 2, 1)) AS key", "id AS value"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "how, size",
    [("left", 6000), ("inner", 6000), ("semi", 6000), ("anti", 6000), ("left", 0)],
)
def test_joining_hot_keys_separately_matches_plain_join(
    spark, no_broadcasts, how, size
):
    df = spark.range(0, size, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(4000).selectExpr(
        "INT(nullif(id div 2, 1)) AS key", "id AS value"
    )
    assert_rows_equal(
        joins.Lookup.measure(lookup_df).join_stored(df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_enrich_as_of_does_not_shuffle_records_for_slowly_changing_machines(
    spark, awkward_dir, plan_of
):
    plan = plan_of(shipping.enrich_as_of(spark, awkward_dir))
    plan_above_scan = plan.partition("FileScan parquet [line_id")[0]
    assert (
        plan.count("FileScan parquet [line_id") == 1
        and "Exchange" not in plan_above_scan
    )


def test_rebalanced_load_writes_one_file_per_small_shard_and_splits_large_shard(
    spark, space
):
    hour = F.when(F.col("id") % 1000 < 5, F.col("id") % 1000).otherwise(0)
    payload = F.to_json(
        F.struct(F.md5(F.col("id").cast("string")).alias("message"))
    ).alias("payload")
    deliveries_df = spark.range(0, 40_000, 1, 4).select(
        payload, F.timestamp_seconds(3600 * hour).alias("received_at")
    )
    deliveries_df.write.parquet(space.path("topic"))
    options = {
        "suffix": "HH",
        "regroup": True,
        "clock": F.col("received_at"),
        "interval": None,
    }
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        topic = Topic(space.path("topic"), "parquet")
        supervise(
            load_logs(
                spark, topic, space.checkpoint("l"), database=space.database, **options
            )
        )
    large_count, *small_counts = (
        num_files
        for _, num_files, _ in sorted(
            collect_rows(get_shard_file_stats(space.shards().partitioned_table()))
        )
    )
    assert large_count > 1 and small_counts == [1] * 4
    assert space.shards().read().count() == 40_000


NO_BROADCAST_RUNS = [
    (shipping.ship_logs, shipping.SHIPPED_MESSAGES_SQL),
    (shipping.enrich_as_of, shipping.MACHINE_VALUES_AS_OF_SQL),
    (segments.resume_from_positions, segments.UNREAD_LINES_SQL),
    (segments.lines_around_match, segments.MATCH_CONTEXT_SQL),
    (maintenance.backfill_enrichment, maintenance.ENRICHED_HISTORY_SQL),
    (health.delivery_lag, health.DELIVERY_LAG_SQL),
    (volume.approx_frequent_messages, volume.FREQUENT_MESSAGES_SQL),
    (security.lateral_reach, security.LATERAL_REACH_SQL),
    (learning.score_unusual_host_days, learning.HOST_DAY_SURPRISE_SQL),
]


@pytest.mark.parametrize(
    "run, sql", NO_BROADCAST_RUNS, ids=[run.__name__ for run, _ in NO_BROADCAST_RUNS]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, plan_of, no_broadcasts, run, sql
):
    result_df = run(spark, awkward_dir)
    assert "Broadcast" not in plan_of(result_df)
    assert_matches_sql(result_df, sql, awkward_dir)
