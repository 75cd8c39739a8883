"""End-to-end tests that run every job through the CLI. All log lines are synthetic."""

from __future__ import annotations

import gzip
import inspect

import pytest

from logweir import cli
from logweir.cli.commands import MONITORS
from logweir.cli.reports import REPORTS
from logweir.plans.health import LATE_ROWS_SQL
from logweir.plans.loading import SHARDED_ROWS_SQL
from logweir.plans.maintenance import CURRENT_MACHINES_SQL
from logweir.plans.volume import VOLUME_SPIKES_SQL
from logweir.schemas import INPUT_TABLE_SCHEMAS, LOG_ROW_SCHEMA
from logweir.sinks.log_tables import LAYOUTS
from logweir.sources.tables import read_table
from logweir.sources.topic import read_messages
from tests import by_hand
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def command(spark, space, tmp_path):
    """Return a CLI runner that replaces `~` with a temporary directory and `DB` with a new database."""
    return lambda command_line: cli.main(
        [
            arg.replace("DB", space.database).replace("~", str(tmp_path))
            for arg in command_line.split()
        ]
    )


def write(path, content):
    path.parent.mkdir(parents=True)
    path.write_bytes(content)


def test_logs_round_trip_between_files_and_tables(
    spark, space, tmp_path, command, capsys
):
    write(
        tmp_path / "in/var/log/syslog/1@1704067200@web1.log",
        b"Dec 31 23:00:00 web1 app: ERROR on /srv\n",
    )
    write(
        tmp_path / "in/var/log/syslog.2.gz/2@1704067200@db1.log.gz",
        gzip.compress(b"Dec  1 10:00:00 db1 app: old\n"),
    )
    machines_df = spark.createDataFrame(
        [("db1", "db1.example", "live", "db", None)], INPUT_TABLE_SCHEMAS["machines"]
    )
    machines_df.write.parquet(str(tmp_path / "machines"))

    command("ship --log-root ~/in --role web --topic ~/topic --checkpoint ~/c1 --once")
    command("load --topic ~/topic --database DB --checkpoint ~/c2 --once")
    for _ in range(2):
        command(
            "backfill-files --log-root ~/in --rejects ~/rejects --database DB --write-id december"
        )
    command("enrich --machines ~/machines --database DB")
    command("repair --database DB")
    command("compact --database DB --sort-by ident host")
    command("reshard --database DB --table DB.by_event_day")
    stored_df = spark.table(space.table_name("by_event_day")).selectExpr(
        "day(time_stamp)", "host", "role", "message"
    )
    assert_rows_equal(
        stored_df,
        [(31, "web1", "web", "ERROR on \\/srv"), (1, "db1.example", "db", "old")],
    )

    command("expire --database DB --cold ~/cold")
    command("unused --database DB")
    command("search error --first 0 --last 9 --database DB")
    stdout = capsys.readouterr().out
    assert (
        "expired shards: 20231201" in stdout
        and "shard=20231201" in stdout
        and "ERROR on" in stdout
    )

    command("republish --database DB --topic ~/again")
    assert_rows_equal(
        read_messages(spark, str(tmp_path / "again"), ["message"]), [("ERROR on /srv",)]
    )
    command(
        "archive --topic ~/again --output ~/archive --by-day --checkpoint ~/c3 --once"
    )
    for _ in range(2):
        command("replay --archive ~/archive --database DB --write-id rebuild")
    assert_rows_equal(space.table().read().select("message"), [("ERROR on \\/srv",)])


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_runs_on_plain_text_topic(spark, space, tmp_path, command, name):
    events = {
        "app": "ERROR",
        "sshd": "Failed password for root from 192.0.2.1 port 22",
        "fail2ban.actions": "NOTICE [sshd] Ban 192.0.2.1",
    }
    lines = (
        f'{{"host":"a","ident":"{i}","message":"{m}","parsed_time":"2024-01-01"}}\n'
        for i, m in events.items()
    )
    write(tmp_path / "topic/1", "".join(lines).encode())
    command(
        f"monitor {name} --topic ~/topic --table DB.summary --checkpoint ~/c --once"
    )
    assert spark.table(space.table_name("summary")).count() > 0


@pytest.mark.parametrize("sink_format", ["json", "orc"])
def test_export_writes_log_rows_in_requested_format(
    spark, tmp_path, command, sink_format
):
    payloads = ['{"message":"a/b","parsed_time":"2024-01-01"}', "bad"]
    write(tmp_path / "topic/1", "\n".join(payloads).encode())
    command(
        f"export --topic ~/topic --format {sink_format} --output ~/out --no-split --checkpoint ~/c --once"
    )
    exported_df = spark.read.load(
        str(tmp_path / "out/daily"), sink_format, LOG_ROW_SCHEMA
    )
    assert_rows_equal(
        exported_df, (by_hand.log_row(payload)[1:] for payload in payloads)
    )


def test_loads_broker_records_and_migrates_daily_tables(
    spark, space, tmp_path, command
):
    write(tmp_path / "topic/1", b'{"message":"again"}\n' * 2)
    command(
        "load-records --topic ~/topic --topic-field id=length(value) --table DB.once --checkpoint ~/c1 --once"
    )
    assert_rows_equal(
        spark.table(space.table_name("once")).select("broker_id", "message"),
        [("19", "again")],
    )
    command(
        "load --topic ~/topic --database DB --layout tables --checkpoint ~/c2 --once"
    )
    command("migrate --database DB")
    assert_rows_equal(space.shards().read().select("message"), [("again",)] * 2)


def test_load_clean_writes_bad_payloads_to_dead_letter_table(
    spark, space, tmp_path, command
):
    write(tmp_path / "topic/1", b'{"message":"a/b"}\nbad\n')
    command(
        "load-clean --topic ~/topic --table DB.good --quarantine DB.bad --checkpoint ~/c --once"
    )
    assert [
        spark.table(space.table_name(name)).first().message for name in ("good", "bad")
    ] == ["a/b", "bad"]


def test_fan_out_routes_sources_by_tag(spark, tmp_path, command, awkward_dir):
    write(tmp_path / "in/1", b"line\n")
    rule_args = f"--rules {awkward_dir}/route_rules.parquet --rule-set storage"
    command(
        f"fan-out --source system.kern=~/in {rule_args} --output ~/out --checkpoint ~/c --once"
    )
    assert [folder.name for folder in (tmp_path / "out").glob("destination=*")] == [
        "destination=route-kernel"
    ]


def test_merge_machines_applies_changes_incrementally(
    spark, tmp_path, command, awkward_dir
):
    command(
        f"merge-machines --table DB.machines --machines {awkward_dir}/machines.parquet --show 0"
    )
    command(
        f"merge-machines --table DB.machines --changes {awkward_dir}/machine_changes.parquet --output ~/out"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), CURRENT_MACHINES_SQL, awkward_dir
    )


def test_ingests_raw_files_and_backfills_multiline_records(
    space, tmp_path, command, awkward_dir
):
    write(
        tmp_path / "in/var/log/syslog/plain.log",
        b"Dec 31 23:00:00 web1 app: crashed\n\tat frame one\n",
    )
    write(tmp_path / "in/var/log/kern.log.1/other.log", b"\tcut off\n")
    command("collect --log-root ~/in --data ~/data --rejects ~/rejects")
    input_args = (
        f"--lines ~/data/log_lines.parquet --machines {awkward_dir}/machines.parquet"
    )
    command(f"backfill-records {input_args} --database DB")
    assert_rows_equal(
        space.shards().read().select("message"),
        [("crashed\\n\\tat frame one",), ("\\tcut off",)],
    )


def test_top_up_backfills_missing_rows_after_partial_load(space, command, awkward_dir):
    topic = f"{awkward_dir}/topic_messages.parquet"
    partial_load_args = (
        f"--topic {topic}/0.parquet --topic-format parquet --recorded-clock"
    )
    command(f"load {partial_load_args} --database DB --checkpoint ~/c --once")
    prior_year_count = space.shards().between(last="20231231").count()
    command(f"top-up --deliveries {topic} --database DB --first 20240101")
    assert space.shards().between(last="20231231").count() == prior_year_count
    command(f"top-up --deliveries {topic} --database DB --first 20231231")
    assert_matches_sql(space.shards().read(), SHARDED_ROWS_SQL, awkward_dir)


def test_watch_new_reports_only_unseen_message_templates(
    spark, space, tmp_path, command
):
    write(tmp_path / "old/1", b'{"message":"took 5 ms"}\n')
    write(tmp_path / "new/1", b'{"message":"took 7 ms"}\n{"message":"disk 1 failed"}\n')
    command("load --topic ~/old --database DB --checkpoint ~/c1 --once")
    command(
        "watch-new --topic ~/new --database DB --table DB.news --checkpoint ~/c2 --once"
    )
    assert_rows_equal(
        spark.table(space.table_name("news")).select("ident", "template"),
        [(None, "disk <*> failed")],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_report_reads_only_requested_shard_range(
    spark, space, tmp_path, command, awkward_dir, layout
):
    shards = space.shards(layout)
    first = "20231208"
    last = "20231220"
    shards.append(read_table(spark, awkward_dir, "log_history").coalesce(1))
    command(
        f"report late_rows_by_shard --database DB --layout {layout} --first {first} --last {last} --output ~/out"
    )
    expected_sql = f"FROM ({LATE_ROWS_SQL}) WHERE shard BETWEEN '{first}' AND '{last}'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), expected_sql, awkward_dir
    )
    assert len(shards.between(first, last).inputFiles()) == 3


def test_sql_exposes_shard_range_as_single_view(spark, space, tmp_path, awkward_dir):
    space.stored_history(awkward_dir)
    options = [
        "--database",
        space.database,
        "--first",
        "20231223",
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["sql", "SELECT DISTINCT shard FROM log_rows", *options])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("20231231",), ("20240101",)]
    )


def test_reports_require_only_history_argument():
    assert all(
        list(inspect.signature(report).bind(None).arguments) == ["history"]
        for report in REPORTS.values()
    )


def test_run_writes_full_result_of_builtin_plan(spark, tmp_path, command, sample_dir):
    command(f"run volume_spikes --data {sample_dir} --output ~/out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), VOLUME_SPIKES_SQL, sample_dir
    )


def test_load_uses_documented_defaults():
    args = cli.build_parser().parse_args(["load", "--topic", "t", "--checkpoint", "c"])
    assert (args.database, args.prefix, args.suffix, args.split) == (
        "logs",
        "daily",
        "yyyyMMdd",
        True,
    )
    assert args.interval == "10 seconds"
