"""Parsing the command line and running a command."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Event
from typing import get_args

from pyspark.sql import DataFrame

from tapeline.cli import reports, streams, upkeep
from tapeline.session import session_builder
from tapeline.streaming.jobs import Flow, StreamJob

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, or else the process's arguments, names."""
    options = vars(build_parser().parse_args(argv))
    command, output, once, restarts = (
        options.pop(name, None) for name in ("command", "output", "once", "restarts")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)

    result = command(
        session_builder(f"tapeline {command.__name__}").getOrCreate(), **options
    )
    if isinstance(result, DataFrame):
        _write_or_show(result, output)
    elif isinstance(result, StreamJob | Flow):
        _run_job(result, once, restarts)


def build_parser() -> argparse.ArgumentParser:
    """A parser with one subcommand per command function."""
    parser = argparse.ArgumentParser(
        "tapeline", description="Ingest, store and analyse an exchange's trade feed."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *upkeep.COMMANDS, *reports.COMMANDS):
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """One option per parameter after the session. An annotation holds the type, the help and perhaps the choices."""
    signature = inspect.signature(command)
    for parameter in list(signature.parameters.values())[1:]:
        kind, description, *choices = get_args(parameter.annotation)
        flag = f"--{_to_kebab_case(parameter.name)}"
        convert = datetime.fromisoformat if kind is datetime else kind
        if choices:
            parser.add_argument(parameter.name, choices=choices[0], help=description)
        elif kind is bool:
            parser.add_argument(flag, action="store_true", help=description)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=convert, required=True, help=description)
        else:
            default_note = (
                "" if parameter.default is None else " (default: %(default)s)"
            )
            parser.add_argument(
                flag,
                type=convert,
                default=parameter.default,
                help=description + default_note,
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help=f"a new folder for the whole result (default: print {MAX_DISPLAY_ROWS} rows)",
        )
    elif signature.return_annotation in (StreamJob, Flow):
        parser.add_argument(
            "--once", action="store_true", help="stop when the present input is used up"
        )
        parser.add_argument(
            "--restarts",
            type=int,
            default=3,
            help="restarts after failures (default: %(default)s)",
        )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_job(job: StreamJob | Flow, once: bool, restarts: int) -> None:
    if once:
        job.drain()
        return
    stop = Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: stop.set())
    job.run_until(stop, restarts)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
