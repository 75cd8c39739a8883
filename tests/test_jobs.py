"""Tests for the shipper, loader and archiver jobs, including restarts and crash recovery. All input is synthetic."""

from __future__ import annotations

import gzip
import json
import logging
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logweir import (
    Shards,
    Table,
    Topic,
    archive_logs,
    load_logs,
    read_topic,
    ship_logs,
    supervise,
    system_sources,
)
from logweir.folders import HadoopPath
from logweir.functions.tags import SYSTEM_TAGS
from logweir.plans import loading, shipping
from logweir.schemas import INPUT_TABLE_SCHEMAS, LOG_ROW_SCHEMA
from logweir.session import default_settings
from logweir.sinks.files import write_archive
from logweir.sinks.topic import publish_topic
from logweir.sources import archive
from logweir.sources.log_files import read_log_files
from logweir.sources.tables import read_table, stream_table
from logweir.sources.topic import RecordFields, read_deliveries, read_messages
from logweir.streaming import loader, shipper
from tests import awkward, by_hand
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import crash_after, inject_task_failures

MACHINE = {"host": "web1.example", "environment": "live", "role": "web"}
BASE_TIME = datetime(2024, 1, 1)


def write_file_atomically(folder, name, *lines):
    """Write lines to a hidden file and atomically rename it into place, as a source machine would."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f".{name}").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (folder / f".{name}").rename(folder / name)


def message(text):
    return json.dumps({"message": text})


def wait_until(condition):
    deadline = time.monotonic() + 60
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


@pytest.fixture
def load(spark, space, inbox):
    def run_loader(job="loader", topic=inbox, **options):
        options = {"database": space.database, "interval": None, **options}
        return supervise(
            load_logs(spark, Topic(str(topic)), space.checkpoint(job), **options)
        )

    return run_loader


def test_segment_metadata_comes_from_filename_with_filesystem_fallback(spark, tmp_path):
    (tmp_path / "7@1704067200@a%2Fb+c.log").write_bytes(
        b"\xef\xbb\xbfone\r\n\n\xffthree"
    )
    (tmp_path / "plain.log").write_bytes(b"four\n")
    (tmp_path / "empty.log").write_bytes(b"")
    os.utime(tmp_path / "plain.log", (0, 86_400.9))
    expected = [
        (7, "a/b c", "t", line, BASE_TIME) for line in ("one\r", "", "\ufffdthree")
    ]
    assert_rows_equal(
        read_log_files(spark, str(tmp_path), "t"),
        expected + [(None, None, "t", "four", datetime(1970, 1, 2))],
    )


def test_reads_gzipped_segment(spark, tmp_path):
    (tmp_path / "7@1704067200@web1.log.gz").write_bytes(gzip.compress(b"one\ntwo"))
    expected = [(7, "web1", "t", line, BASE_TIME) for line in ("one", "two")]
    assert_rows_equal(read_log_files(spark, str(tmp_path), "t"), expected)


def test_shipper_publishes_exactly_once_across_restarts(spark, space, tmp_path, caplog):
    topic = Topic(space.path("topic"))
    line = "Dec 31 23:59:58 web1 kernel: mirrored"

    def run_shipper():
        sources = system_sources(str(tmp_path))
        return supervise(
            ship_logs(
                spark,
                sources,
                MACHINE,
                topic,
                space.checkpoint("s"),
                year=2020,
                interval=None,
            )
        )

    write_file_atomically(tmp_path / "var/log/kern.log", "1", line, "not syslog")
    assert run_shipper() == {"lines": 2, "unmatched_lines": 1}
    assert "unmatched_lines=1" in caplog.text
    write_file_atomically(tmp_path / "var/log/syslog", "2", line)
    write_file_atomically(tmp_path / "var/log/kern.log", "3", line)
    os.utime(tmp_path / "var/log/kern.log/3", (0, time.time() - 90 * 86_400))
    assert run_shipper()["lines"] == 2
    assert not run_shipper()
    record = (
        "Dec 31 23:59:58",
        "web1.example",
        "kernel",
        None,
        "mirrored",
        "2020-12-31T23:59:58+00:00",
        "live",
        "web",
    )
    assert_rows_equal(read_messages(spark, topic.location), [record] * 3)


def test_shipper_skips_segments_older_than_max_age(spark, space, tmp_path):
    line_counts = []
    for age_in_days in (0, 31, 29):
        write_file_atomically(
            tmp_path, str(age_in_days), "Dec 31 23:59:58 web1 app: hello"
        )
        os.utime(tmp_path / str(age_in_days), (0, time.time() - age_in_days * 86_400))
        lines_df = shipper.stream_sources(spark, {"app": str(tmp_path)}, max_age="30d")
        query = ship_logs(
            spark,
            lines_df,
            MACHINE,
            Topic(space.path("topic")),
            space.checkpoint("s"),
            interval=None,
        )
        line_counts.append(supervise(query)["lines"])
    assert line_counts == [1, 0, 1]


def test_shipper_resolves_time_zones_from_lookup_too_large_to_broadcast(
    spark, space, tmp_path, no_broadcasts
):
    write_file_atomically(
        tmp_path, "1@1704067200@web1.log", "Jan  1 05:30:00 web1 app: hello"
    )
    machines_df = spark.createDataFrame(
        [("web1", None, "live", "web", "Asia/Kolkata")], INPUT_TABLE_SCHEMAS["machines"]
    )
    topic = Topic(space.path("topic"))
    options = {"local_clocks": True, "interval": None}
    supervise(
        ship_logs(
            spark,
            {"app": str(tmp_path)},
            machines_df,
            topic,
            space.checkpoint("s"),
            **options,
        )
    )
    assert_rows_equal(
        read_messages(spark, topic.location, ["parsed_time", "role"]),
        [("2024-01-01T00:00:00+00:00", "web")],
    )


@pytest.mark.parametrize("local_clocks, clock", [(False, "05:30"), (True, "00:00")])
def test_shipper_publishes_dated_lines_when_enabled(
    spark, space, tmp_path, local_clocks, clock
):
    raw_time = "2024-01-01 05:30:00,250"
    write_file_atomically(
        tmp_path,
        "1@1704067200@web1.log",
        f"{raw_time} fail2ban.actions [7]: Ban",
        "neither format",
    )
    machines_df = spark.createDataFrame(
        [("web1", None, "live", "web", "Asia/Kolkata")], INPUT_TABLE_SCHEMAS["machines"]
    )
    topic = Topic(space.path("topic"))
    options = {"local_clocks": local_clocks, "dated_lines": True, "interval": None}
    counts = supervise(
        ship_logs(
            spark,
            {"bans": str(tmp_path)},
            machines_df,
            topic,
            space.checkpoint("s"),
            **options,
        )
    )
    assert counts == {"lines": 2, "unmatched_lines": 1}
    record = (
        raw_time,
        "web1",
        "fail2ban.actions",
        "7",
        "Ban",
        f"2024-01-01T{clock}:00.250000+00:00",
        "live",
        "web",
    )
    assert_rows_equal(read_messages(spark, topic.location), [record])


@pytest.mark.parametrize("layout", ["partitions", "tables"])
def test_replayed_batch_stays_in_original_shard(space, inbox, load, layout):
    write_file_atomically(inbox, "1", message("a"), message("a"), "bad")
    options = {"layout": layout, "suffix": "yyyyMMddHHmmssSSS"}
    with crash_after(Shards, "append"):
        load(**options)
    shards = Shards(space.spark, space.database, **options)
    stored_rows = collect_rows(shards.read())
    assert load(**options)["deliveries"] == len(stored_rows) == 3
    assert not load(**options)
    assert_rows_equal(shards.read(), stored_rows)


def test_loader_task_failures_do_not_duplicate_rows_or_metrics(
    spark, space, awkward_dir
):
    deliveries_df = inject_task_failures(
        stream_table(spark, awkward_dir, "topic_messages")
    )
    options = {"clock": F.col("received_at"), "interval": None}
    counts = supervise(
        loader.load_sharded(
            deliveries_df, space.shards(), space.checkpoint("l"), **options
        )
    )
    assert_matches_sql(space.shards().read(), loading.SHARDED_ROWS_SQL, awkward_dir)
    assert counts["deliveries"] == space.shards().read().count()


def test_shipper_task_failures_do_not_duplicate_messages(spark, space, awkward_dir):
    lines_df = inject_task_failures(
        stream_table(spark, awkward_dir, "log_lines").filter(
            F.col("tag").isin(*SYSTEM_TAGS)
        )
    )
    machines_df = read_table(spark, awkward_dir, "machines")
    topic = Topic(space.path("topic"))
    supervise(
        ship_logs(
            spark, lines_df, machines_df, topic, space.checkpoint("s"), interval=None
        )
    )
    assert_matches_sql(
        read_messages(spark, topic.location), shipping.SHIPPED_MESSAGES_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    "options", [{"layout": "partitions"}, {"layout": "tables"}, {"split": False}]
)
def test_two_loaders_share_a_destination(space, tmp_path, load, options):
    for job in ("first", "second"):
        write_file_atomically(tmp_path / job, "1", message(job))
        load(job, tmp_path / job, **options)
    stored_df = (
        space.shards(options["layout"]).read()
        if "layout" in options
        else space.table().read()
    )
    assert_rows_equal(stored_df.select("message"), [("first",), ("second",)])


def test_daily_tables_are_rediscovered_after_catalog_loss(spark, space, inbox, load):
    write_file_atomically(inbox, "1", message("kept"))
    load(layout="tables")
    for table in spark.catalog.listTables(space.database):
        spark.sql(f"DROP TABLE {space.table_name(table.name)}")
    assert_rows_equal(space.shards("tables").read().select("message"), [("kept",)])


def test_batch_with_only_bad_payloads_is_reported_and_stored(
    spark, space, inbox, caplog
):
    write_file_atomically(inbox, "1", "not json", "[]", '{"host":1}')
    write_file_atomically(inbox, "2", '{"host":"Exception"}')
    topic = Topic(str(inbox), options={"maxFilesPerTrigger": "1"})
    batch_metrics = []
    query = load_logs(
        spark,
        topic,
        space.checkpoint("l"),
        database=space.database,
        split=False,
        interval=None,
    )
    supervise(query, lambda _, counts: batch_metrics.append(tuple(counts.values())))
    assert sorted(batch_metrics) == [(1, 1, 0, 0), (3, 0, 1, 2)]
    assert [
        record.levelno for record in caplog.records if "type_errors=2" in record.message
    ] == [logging.WARNING]
    assert space.table().read().count() == 4
    assert len((space.table().location / "_appends").children()) == 1


def test_loader_reports_metrics_while_running(spark, space, inbox):
    write_file_atomically(inbox, "0", "bad")
    query = load_logs(
        spark,
        Topic(str(inbox)),
        space.checkpoint("l"),
        database=space.database,
        interval="1 second",
    )

    def on_batch(batch_id, counts):
        if batch_id < 2:
            write_file_atomically(inbox, str(batch_id + 1), "bad")
        else:
            query.stop()

    assert supervise(query, on_batch)["parse_errors"] == 3


def test_loader_with_processing_time_trigger_ingests_new_messages(spark, space, inbox):
    options = {
        "database": space.database,
        "split": False,
        "escape": False,
        "interval": "200 milliseconds",
    }
    query = load_logs(spark, Topic(str(inbox)), space.checkpoint("l"), **options)
    try:
        for count in (1, 2):
            write_file_atomically(inbox, str(count), message(f"/{count}"))
            wait_until(lambda count=count: space.table().read().count() == count)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(space.table().read().select("message"), [("/1",), ("/2",)])


def test_rows_are_sharded_by_wall_clock_time(spark, sample_dir):
    started_at = datetime.now(timezone.utc)
    stored_df = loading.load_by_wall_clock(spark, sample_dir)
    allowed_shards = {
        f"daily_{ts:%Y%m%d}" for ts in (started_at, datetime.now(timezone.utc))
    }
    assert {name for name, *_ in collect_rows(stored_df)} <= allowed_shards
    assert_matches_sql(
        stored_df.drop("table_name"), loading.LOADED_ROWS_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "options",
    [{"prefix": "a-b"}, {"database": "a.b"}, {"suffix": "yyyy/MM"}, {"layout": "x"}],
)
def test_invalid_options_are_rejected_before_query_starts(spark, load, options):
    with pytest.raises(ValueError):
        load(**options)
    assert not spark.streams.active


def test_recovers_from_crash_between_main_and_dead_letter_writes(spark, space, inbox):
    deliveries = [
        (1, 1, BASE_TIME, BASE_TIME, message("a/b")),
        (2, 2, BASE_TIME, BASE_TIME, "bad"),
    ]
    awkward.write_file(inbox / "1.parquet", "topic_messages", deliveries)
    table = space.table_name("good")
    dead_letter_table = space.table_name("bad")

    def run_loader():
        df = read_topic(spark, Topic(str(inbox), "parquet"))
        supervise(
            loader.load_with_dead_letter_table(
                df, table, dead_letter_table, space.checkpoint("l"), interval=None
            )
        )

    with crash_after(Table, "take_files"):
        run_loader()
    run_loader()
    assert_rows_equal(spark.table(table).select("delivery_id", "message"), [(1, "a/b")])
    assert_rows_equal(spark.table(dead_letter_table), [(2, "malformed JSON", "bad")])


def test_archive_preserves_all_lines_across_restarts(spark, space, inbox):
    lines = ["", "not json\r", " a\rb\u2028 ", message("x"), ""]
    for name in ("1", "2", None):
        if name:
            write_file_atomically(inbox, name, *lines)
        supervise(
            archive_logs(
                spark,
                Topic(str(inbox)),
                space.path("a"),
                space.checkpoint("a"),
                interval=None,
            )
        )
    assert_rows_equal(
        archive.read_archive(spark, space.path("a")), [(line,) for line in lines * 2]
    )


@pytest.mark.parametrize("count", [1, 90_000])
def test_archive_preserves_leading_bom_regardless_of_file_size(spark, space, count):
    payload_col = F.concat(
        F.lit("\ufeff"), F.lpad(F.col("id").cast("string"), 400, " ")
    ).alias("payload")
    payloads_df = spark.range(0, count, 1, 1).select(payload_col)
    folder = space.path("raw archive")
    for df in (payloads_df, spark.createDataFrame([("unmarked",)], "payload STRING")):
        write_archive(df, folder, day=F.to_date(F.lit(BASE_TIME)))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        expected = (
            (line, BASE_TIME.date())
            for (line,) in [*collect_rows(payloads_df), ("unmarked",)]
        )
        assert_rows_equal(archive.read_archive(spark, folder, by_day=True), expected)


def test_streaming_sink_directory_rejects_other_writers_to_prevent_data_loss(
    spark, space, inbox
):
    write_file_atomically(inbox, "1", "line")
    supervise(
        archive_logs(
            spark,
            Topic(str(inbox)),
            space.path("a"),
            space.checkpoint("first"),
            interval=None,
        )
    )
    with pytest.raises(ValueError, match="folder of its own"):
        archive_logs(
            spark,
            Topic(str(inbox)),
            space.path("a"),
            space.checkpoint("second"),
            interval=None,
        )
    with pytest.raises(ValueError, match="belongs to a stream"):
        write_archive(
            spark.createDataFrame([("line",)], "payload STRING"), space.path("a")
        )


def test_parquet_topic_supports_null_and_multiline_payloads(spark, space):
    topic = Topic(space.path("topic"), "parquet")
    payloads = [None, '{\n"host":"a"}']
    publish_topic(
        spark.createDataFrame([(payload,) for payload in payloads], "payload STRING"),
        topic,
    )
    options = {
        "catalog": "spark_catalog",
        "database": space.database,
        "clock": F.col("received_at"),
        "interval": None,
    }
    supervise(load_logs(spark, topic, space.checkpoint("l"), **options))
    assert_rows_equal(
        space.shards().read().drop("table_name"),
        (by_hand.log_row(payload)[1:] for payload in payloads),
    )


def test_topic_supports_any_connector_with_value_column(spark, space):
    topic = Topic(None, "rate-micro-batch", {"rowsPerBatch": "2"})
    query = publish_topic(
        read_topic(spark, topic),
        Topic(None, "noop"),
        space.checkpoint("relay"),
        "1 hour",
    )
    try:
        wait_until(lambda: query.lastProgress)
    finally:
        query.stop()
    assert query.lastProgress.numInputRows == 2


@pytest.mark.parametrize("split", [True, False])
def test_loader_warns_about_bad_payloads_without_supervise(
    spark, space, inbox, caplog, split
):
    write_file_atomically(inbox, "1", message("good"), "bad", "[]")
    options = {"database": space.database, "split": split, "interval": None}
    load_logs(
        spark, Topic(str(inbox)), space.checkpoint("l"), **options
    ).awaitTermination()
    (warning,) = (
        record for record in caplog.records if record.levelno == logging.WARNING
    )
    assert "parse_errors=1, type_errors=1" in warning.message


def test_export_matches_loader_rows_except_timestamps_unsupported_by_orc(
    spark, data_dir
):
    stored_time_sql = """time_stamp + CASE WHEN format = 'json' THEN INTERVAL 0 DAY
        WHEN time_stamp BETWEEN '1969-12-31 23:59:59.001' AND '1969-12-31 23:59:59.999999' THEN INTERVAL 1 SECOND
        WHEN time_stamp = '1582-10-10' THEN INTERVAL 5 DAY ELSE INTERVAL 0 DAY END"""
    expected_sql = f"SELECT * REPLACE ({stored_time_sql} AS time_stamp) FROM ({loading.EXPORTED_ROWS_SQL})"
    assert_matches_sql(loading.export_sharded(spark, data_dir), expected_sql, data_dir)


def test_export_appends_to_daily_shards_exactly_once_after_crash(
    spark, space, inbox, caplog
):
    def run_export():
        deliveries_df = read_topic(spark, Topic(str(inbox), "parquet"))
        sink_args = ("json", space.path("out"))
        query = loader.export_logs(
            deliveries_df,
            *sink_args,
            space.checkpoint("e"),
            None,
            clock=F.col("received_at"),
        )
        query.awaitTermination()

    daily_deliveries = [
        (day, day, BASE_TIME, datetime(2024, 1, day), message(str(day)))
        for day in (1, 2)
    ]
    awkward.write_file(inbox / "1.parquet", "topic_messages", daily_deliveries)
    with crash_after(HadoopPath, "move_to"):
        run_export()
    awkward.write_file(
        inbox / "2.parquet", "topic_messages", [(3, 3, BASE_TIME, BASE_TIME, "bad")]
    )
    run_export()
    for name, messages in {
        "daily_20240101": ["1", "bad"],
        "daily_20240102": ["2"],
    }.items():
        assert_rows_equal(
            spark.read.json(space.path(f"out/{name}"), LOG_ROW_SCHEMA).select(
                "message"
            ),
            zip(messages),
        )
    assert "parse_errors=1" in caplog.text


def test_export_substitutes_destination_name_into_connector_options(
    spark, space, inbox
):
    write_file_atomically(inbox, "1", message("a"))
    sink_args = (
        "orc",
        None,
        space.checkpoint("e"),
        None,
        {"path": space.path("{name}")},
    )
    supervise(
        loader.export_logs(
            read_topic(spark, Topic(str(inbox))),
            *sink_args,
            suffix="yyyy",
            clock=F.lit(BASE_TIME),
        )
    )
    assert_rows_equal(
        spark.read.orc(space.path("daily_2024")), [by_hand.log_row(message("a"))[1:]]
    )


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_deduplication_keeps_identical_payloads_with_distinct_or_null_ids(
    spark, space, inbox, horizon
):
    topic = Topic(str(inbox), "parquet")
    table = space.table_name("once")
    publish_topic(
        spark.createDataFrame([(message("published"),)] * 3, "payload STRING"), topic
    )
    awkward.write_file(
        inbox / "1.parquet",
        "topic_messages",
        [(None, None, None, None, message("no id"))] * 2,
    )
    deliveries_df = read_topic(spark, topic)
    supervise(
        loader.load_without_redeliveries(
            deliveries_df, table, space.checkpoint("l"), None, horizon=horizon
        )
    )
    counts_df = (
        spark.table(table)
        .groupBy("message")
        .agg(F.count("*"), F.count_distinct("message_id"))
    )
    assert_rows_equal(counts_df, [("published", 3, 3), ("no id", 2, 0)])


def test_deduplicates_redeliveries_by_broker_id_and_publish_time(
    spark, space, inbox, caplog
):
    fields = RecordFields(
        "body",
        "concat(lane, '-', place)",
        "sent",
        "body STRING, lane INT, place INT, sent LONG",
    )
    topic = Topic(str(inbox), "json", fields=fields)
    table = space.table_name("once")
    base = {"body": message("a"), "lane": 0, "place": 7, "sent": 0}
    variants = [{**base, "place": 8}, {**base, "sent": 1}, {**base, "body": None}]
    without_id = {**base, "lane": None}
    for i, records in enumerate(
        ([base, base, without_id, without_id], [base, without_id, *variants, *variants])
    ):
        write_file_atomically(inbox, str(i), *map(json.dumps, records))
        loader.load_broker_records(
            spark, topic, table, space.checkpoint("l"), None
        ).awaitTermination()
    expected = [
        ("0-7", 0, "a"),
        ("0-8", 0, "a"),
        ("0-7", 1, "a"),
        ("0-7", 0, None),
        *[(None, 0, "a")] * 3,
    ]
    assert_rows_equal(
        spark.table(table).select(
            "broker_id", F.unix_seconds("published_at"), "message"
        ),
        expected,
    )
    assert "parse_errors=2" in caplog.text
    assert read_topic(spark, topic, keep=["lane"]).columns == [
        "payload",
        "broker_id",
        "published_at",
        "lane",
    ]

    by_id_table = space.table_name("by_message_id")
    supervise(
        loader.load_without_redeliveries(
            read_deliveries(spark, topic), by_id_table, space.checkpoint("m"), None
        )
    )
    assert spark.table(by_id_table).count() == len(expected)
