"""Tests that bound shuffle, spill and output bytes for template-based jobs when lookups are too large to broadcast.

All log rows are synthetic.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from logweir.learning import incidents
from logweir.learning.templates import Templates
from logweir.plans import learning, monitoring
from logweir.session import default_settings
from logweir.sources.tables import read_table, table_path
from tests.compare import assert_rows_equal

ROWS, OUTAGE_ROWS = 20_000, 40
ROUTINE = "request <*> from client <*> was sent to pool <*> by the proxy"
OUTAGE = "lost the quorum"


def write_high_cardinality_logs(spark, data_dir):
    """Write logs for thousands of services with unique routine messages and one outage.

    Also write two topic deliveries: one with a known (ident, template) pair and one with a new pair.
    """

    def hash_bucket(num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(num_buckets)), num_buckets)

    is_outage = F.col("id") < OUTAGE_ROWS
    routine_message = F.format_string(
        ROUTINE.replace("<*>", "%d"), "id", hash_bucket(6000), hash_bucket(9)
    )
    history = spark.range(0, ROWS, 1, 4).select(
        F.lit("20231201").alias("shard"),
        F.timestamp_seconds(
            1_701_388_800
            + F.when(is_outage, F.col("id")).otherwise(hash_bucket(86_400))
        ).alias("time_stamp"),
        F.format_string("host%d", hash_bucket(500)).alias("host"),
        F.when(is_outage, "db")
        .otherwise(F.format_string("app%d", hash_bucket(5000)))
        .alias("ident"),
        F.when(is_outage, OUTAGE).otherwise(routine_message).alias("message"),
    )
    for name in ("log_history", "service_history"):
        history.write.parquet(table_path(data_dir, name))
    payload = F.struct(
        F.when(F.col("id") == 0, "db").otherwise("web").alias("ident"),
        F.lit(OUTAGE).alias("message"),
    )
    id_columns = dict.fromkeys(("delivery_id", "message_id"), F.col("id"))
    time_columns = dict.fromkeys(
        ("published_at", "received_at"), F.timestamp_seconds("id")
    )
    deliveries = spark.range(2).withColumns(
        {**id_columns, **time_columns, "payload": F.to_json(payload)}
    )
    deliveries.drop("id").write.parquet(table_path(data_dir, "topic_messages"))


@pytest.fixture
def measured(spark, tmp_path):
    """Return a function that runs a job on the high-cardinality logs.

    The function returns the job's result and its I/O bytes per input row, taken from Spark's event log.
    """

    def measure_job(job):
        write_high_cardinality_logs(spark, str(tmp_path))
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf, context.hadoopConfiguration()
        )
        context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        context.addSparkListener(listener)
        try:
            with default_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}
            ):
                job(spark, str(tmp_path)).write.parquet(str(tmp_path / "result"))
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        task_metrics = (
            json.loads(line).get("Task Metrics")
            for line in (tmp_path / "events").read_text().splitlines()
        )
        return (
            spark.read.parquet(str(tmp_path / "result")),
            sum(get_task_io_bytes(metrics) for metrics in task_metrics if metrics)
            / ROWS,
        )

    return measure_job


def get_task_io_bytes(metrics):
    shuffle_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
    return (
        shuffle_bytes
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
    )


def test_outage_tracing_stays_within_io_budget(measured):
    result, bytes_per_row = measured(learning.trace_service_outages)
    assert_rows_equal(
        result.select("template", "first_ident", "row_count"),
        [(OUTAGE, "db", OUTAGE_ROWS)],
    )
    assert 0 < bytes_per_row < 550


def test_new_template_detection_stays_within_io_budget(measured):
    flagged, bytes_per_row = measured(monitoring.stream_new_templates)
    assert_rows_equal(
        flagged.select("ident", "template", "row_count"), [("web", OUTAGE, 1)]
    )
    assert 0 < bytes_per_row < 400


def test_incident_grouping_stays_within_io_budget(measured):
    result, bytes_per_row = measured(learning.group_incidents)
    assert_rows_equal(
        result.select("template", "is_first_cause", "row_count"),
        [(OUTAGE, True, OUTAGE_ROWS)],
    )
    assert 0 < bytes_per_row < 400


def test_template_mining_stays_within_io_budget(measured):
    mined, bytes_per_row = measured(learning.mine_templates)
    assert_rows_equal(
        mined.groupBy("template").count(),
        [(ROUTINE, ROWS - OUTAGE_ROWS), (OUTAGE, OUTAGE_ROWS)],
    )
    assert 0 < bytes_per_row < 400


def test_incident_grouping_with_pretrained_templates_does_not_shuffle_messages(
    spark, space, measured, monkeypatch
):
    data_dir = space.path("fleet")
    write_high_cardinality_logs(spark, data_dir)
    monkeypatch.setattr(
        incidents,
        "mine_templates",
        Templates.learn(read_table(spark, data_dir, "log_history")).assign,
    )
    result, bytes_per_row = measured(learning.group_incidents)
    assert_rows_equal(
        result.select("template", "is_first_cause", "row_count"),
        [(OUTAGE, True, OUTAGE_ROWS)],
    )
    assert 0 < bytes_per_row < 60
