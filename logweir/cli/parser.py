"""The commands and their options."""

from __future__ import annotations

import inspect
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from logweir.cli import commands
from logweir.cli.reports import REPORTS
from logweir.functions.times import DAILY_SUFFIX
from logweir.schemas import MACHINE_FIELDS
from logweir.sinks.control import FLUSH_INTERVAL
from logweir.sinks.log_tables import LAYOUTS
from logweir.sources.log_files import UNLIMITED_FILE_AGE

# Registers a job as a command with some shared groups of options, and returns its parser for the rest.
AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen command's function as `job`."""
    parser = ArgumentParser(
        prog="logweir",
        description="Ship, load, maintain and analyse a fleet's system logs.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[[SparkSession, Namespace], None], *groups: Callable
    ) -> ArgumentParser:
        options = choices.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for add_group in groups:
            add_group(options)
        return options

    _add_streaming_commands(command)
    _add_maintenance_commands(command)
    _add_query_commands(command)
    return parser


def _add_streaming_commands(command: AddCommand) -> None:
    options = command(
        commands.ship,
        _source_options,
        _topic_options,
        _stream_options,
        _machine_options,
    )
    options.add_argument(
        "--year",
        type=int,
        help="year of the log lines, instead of the one nearest their file's",
    )
    options.add_argument(
        "--local-clocks",
        action="store_true",
        help="read times in each machine's time zone",
    )
    options.add_argument(
        "--dated-lines",
        action="store_true",
        help="also ship lines that start with a full date",
    )

    options = command(commands.fan_out, _source_options, _stream_options)
    options.add_argument(
        "--rules", required=True, help="Parquet table of routing rules"
    )
    options.add_argument("--rule-set", required=True)
    options.add_argument(
        "--output", required=True, help="folder under which each route gets its own"
    )

    options = command(
        commands.load,
        _topic_options,
        _stream_options,
        _clock_option,
        _layout_options,
        _row_options,
    )
    options.add_argument(
        "--split",
        action=BooleanOptionalAction,
        default=True,
        help="write shards, not one table",
    )
    options.add_argument(
        "--regroup",
        action="store_true",
        help="shuffle by shard, if batches span many shards",
    )

    options = command(
        commands.load_clean, _topic_options, _stream_options, _table_option
    )
    options.add_argument("--quarantine", required=True, metavar="DATABASE.TABLE")

    command(commands.load_records, _topic_options, _stream_options, _table_option)

    options = command(
        commands.export, _topic_options, _stream_options, _clock_option, _row_options
    )
    options.add_argument(
        "--prefix",
        default="daily",
        help="name of the destination, or start of their names",
    )
    options.add_argument(
        "--split",
        action=BooleanOptionalAction,
        default=True,
        help="write one destination per shard",
    )
    options.add_argument(
        "--format", required=True, help="a file format or the name of a Spark connector"
    )
    options.add_argument("--output", help="folder, for a file format")
    options.add_argument(
        "--option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )

    options = command(commands.archive, _topic_options, _stream_options, _clock_option)
    options.add_argument("--output", required=True, help="folder of the archive")
    options.add_argument(
        "--by-day", action="store_true", help="write one folder per day of receipt"
    )

    options = command(commands.monitor, _topic_options, _stream_options, _table_option)
    options.add_argument("name", choices=commands.MONITORS)

    command(
        commands.watch_new,
        _topic_options,
        _stream_options,
        _table_option,
        _range_options,
    )


def _add_maintenance_commands(command: AddCommand) -> None:
    options = command(commands.merge_machines, _table_option, _output_options)
    options.add_argument("--machines", help="Parquet table of machines")
    options.add_argument("--changes", help="Parquet table of edits")

    options = command(
        commands.backfill_files, _machine_options, _shard_options, _write_id_option
    )
    options.add_argument(
        "--log-root", required=True, help="folder under which the copies lie"
    )
    options.add_argument(
        "--rejects", required=True, help="folder in which to list unreadable files"
    )

    options = command(commands.collect)
    options.add_argument(
        "--log-root", required=True, help="folder under which the copies lie"
    )
    options.add_argument(
        "--data", required=True, help="folder of input tables that has no log_lines yet"
    )
    options.add_argument(
        "--rejects", required=True, help="folder in which to list unreadable files"
    )

    options = command(commands.backfill_records, _shard_options, _write_id_option)
    options.add_argument(
        "--lines", required=True, help="Parquet table of collected lines"
    )
    options.add_argument("--machines", required=True, help="Parquet table of machines")
    options.add_argument("--changes", help="Parquet table of edits")

    options = command(commands.top_up, _shard_options, _row_options)
    options.add_argument(
        "--deliveries",
        required=True,
        help="Parquet topic that was loaded with --recorded-clock",
    )
    options.add_argument(
        "--first",
        required=True,
        metavar="SHARD",
        help="first shard that is still as it was loaded",
    )

    options = command(commands.replay, _shard_options, _write_id_option)
    options.add_argument("--archive", required=True, help="folder of the archive")

    options = command(commands.enrich, _shard_options, _before_option)
    options.add_argument("--machines", required=True, help="Parquet table of machines")

    options = command(commands.compact, _shard_options, _before_option)
    options.add_argument(
        "--sort-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="order the rows of each new file",
    )

    options = command(commands.expire, _shard_options)
    options.add_argument("--cold", required=True, help="folder of the cold storage")
    options.add_argument("--keep-days", type=int, default=14)

    command(commands.repair, _shard_options, _before_option)
    command(commands.reshard, _shard_options, _table_option)
    command(commands.republish, _range_options, _topic_options)
    command(commands.migrate, _shard_options)
    command(commands.unused, _shard_options)


def _add_query_commands(command: AddCommand) -> None:
    options = command(commands.search, _output_options)
    options.add_argument("phrase")
    _range_options(options, required=True)

    command(commands.sql, _range_options, _output_options).add_argument("query")
    _add_function_choice(
        command(commands.report, _range_options, _output_options), REPORTS
    )

    options = command(commands.run, _output_options)
    _add_function_choice(options, commands.get_builtin_plans())
    options.add_argument("--data", required=True, help="folder of the input tables")


def _add_function_choice(
    options: ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Take the name of one of `functions`, and have the help say what each gives."""
    options.add_argument(
        "name", choices=sorted(functions), metavar="NAME", help="see below"
    )
    summaries = (
        f"  {name:28}{inspect.getdoc(functions[name]).splitlines()[0]}"
        for name in sorted(functions)
    )
    options.epilog, options.formatter_class = (
        "\n".join(["names:", *summaries]),
        RawDescriptionHelpFormatter,
    )


def _source_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--log-root", help="folder under which copies of the four system logs land"
    )
    options.add_argument(
        "--source", type=_pair, action="append", default=[], metavar="TAG=FOLDER"
    )
    options.add_argument(
        "--max-age",
        default=UNLIMITED_FILE_AGE,
        help="never ship segments this much older than the newest",
    )


def _topic_options(options: ArgumentParser) -> None:
    options.add_argument("--topic", help="folder of the topic")
    options.add_argument(
        "--topic-format",
        default="text",
        help="text, parquet or the name of a Spark connector",
    )
    options.add_argument(
        "--topic-option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    field_help = "where a broker's records have their payload, id or time, or what their schema is"
    options.add_argument(
        "--topic-field",
        type=_pair,
        action="append",
        default=[],
        metavar="WHAT=SQL",
        help=field_help,
    )


def _stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which to save the read position",
    )
    options.add_argument(
        "--interval", default=FLUSH_INTERVAL, help="time between flushes (%(default)s)"
    )
    options.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )


def _clock_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--recorded-clock",
        action="store_true",
        help="use a Parquet topic's received_at as the time",
    )


def _machine_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--machines", help="Parquet table of machines, keyed by source_host"
    )
    for name in MACHINE_FIELDS:
        options.add_argument(
            f"--{name}", help=f"a single machine's {name}, instead of --machines"
        )


def _shard_options(options: ArgumentParser) -> None:
    options.add_argument("--catalog")
    options.add_argument("--database", default="logs")
    options.add_argument(
        "--prefix",
        default="daily",
        help="name of the table, or start of the shards' names",
    )


def _layout_options(options: ArgumentParser) -> None:
    _shard_options(options)
    options.add_argument(
        "--layout", choices=LAYOUTS, default=LAYOUTS[0], help="what a shard is"
    )


def _range_options(options: ArgumentParser, required: bool = False) -> None:
    _layout_options(options)
    options.add_argument(
        "--suffix", default=DAILY_SUFFIX, help="date pattern that names the shards"
    )
    options.add_argument(
        "--first", required=required, metavar="SHARD", help="first shard to read"
    )
    options.add_argument(
        "--last", required=required, metavar="SHARD", help="last shard to read"
    )


def _row_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--suffix", default=DAILY_SUFFIX, help="date pattern that names the shards"
    )
    options.add_argument(
        "--escape",
        action=BooleanOptionalAction,
        default=True,
        help="store text JSON-escaped",
    )


def _before_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--before", metavar="SHARD", help="leave this shard and later ones alone"
    )


def _table_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, metavar="DATABASE.TABLE", help="table to write"
    )


def _write_id_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--write-id",
        help="name for this load; running it again under that name adds nothing twice",
    )


def _output_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
