"""CLI with one subcommand per function in ``commands`` and one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from probewatch.commands import BATCH_COMMANDS, STREAM_COMMANDS, LiveJob, query
from probewatch.plans.catalog import discover_queries
from probewatch.session import build_session
from probewatch.sources.topics import NEWEST, OLDEST
from probewatch.streaming.runner import Runner, await_all

_OPTION_HELP = {
    "alerts": "the alert table",
    "chat_id": "the chat to notify; without it no notification is written",
    "contamination": "share of the training rows to call outliers",
    "cooldown": "seconds for which a sent alert suppresses those that do not outrank it",
    "cutoff": "readings before this time expire",
    "data_dir": "folder with one <table>.parquet for each input table",
    "figures": "folder in which to keep the dashboard's figures current",
    "folder": "folder of the Parquet table to write",
    "history": "stored readings from which a new table starts",
    "lateness": "seconds after its end for which a window accepts messages",
    "limit": "length of the page",
    "model": "folder of the isolation forest",
    "name": "one of the queries below",
    "origin": "name under which the archive's message ids are unique",
    "outbox": "table that takes the notifications",
    "outcomes": "table that takes what became of every message",
    "output": "table to append the result to",
    "quarantine": "folder for the rows that are set aside",
    "reading_source": "the reading topic",
    "readings": "the readings table",
    "rejects": "table that takes invalid messages with their reason",
    "requests": "table of temperature and z-score pairs",
    "rows": "readings to print per batch",
    "seconds": "how long a sensor may go unheard",
    "seed": "seed of the random choices",
    "sensor_id": "keep only this sensor",
    "severity": "keep only this severity",
    "slide": "seconds between the starts of windows",
    "source": "the topic to read",
    "summaries": "folder of the hourly summaries",
    "table": "table to append to",
    "threshold": "standard deviations to exceed",
    "topic": "the topic to publish to",
    "trees": "number of trees",
    "window": "length of a window in seconds",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="probewatch",
        epilog="Topics are folders or kafka://SERVERS/NAME. Tables are folders or JDBC_URL#NAME.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*STREAM_COMMANDS, *BATCH_COMMANDS):
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=inspect.getdoc(command),
            description=inspect.getdoc(command),
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
        if command in STREAM_COMMANDS:
            _add_stream_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand to completion."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    command = options.pop("command")
    spark = build_session(f"probewatch {_to_kebab_case(command.__name__)}")
    if command in STREAM_COMMANDS:
        runner = Runner(options.pop("checkpoint"), options.pop("interval"))
        await_all(command(LiveJob(spark, runner, options.pop("start")), **options))
    else:
        command(spark, **options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    default = parameter.default
    help_text = _OPTION_HELP[parameter.name]
    if default is parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None, help=help_text)
    else:
        help_text = f"{help_text} (default: {default})"
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    parser.add_argument(
        "--interval", help="such as '10 seconds'; without it, catch up and end"
    )
    parser.add_argument(
        "--start",
        choices=(OLDEST, NEWEST),
        default=OLDEST,
        help="where the first run begins",
    )


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(fn)}"
        for name, fn in discover_queries().items()
    )
    return "\n".join(["queries:", *entries])


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
