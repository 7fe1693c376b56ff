"""CLI entry point: parse arguments, run a command and print its result."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.cli.commands import COMMANDS
from meterlake.plans.gates import GateError
from meterlake.session import build_session
from meterlake.sources.csv_export import MissingColumnError
from meterlake.sources.exports import write_json_lines

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "meterlake", description="Jobs on half-hourly electricity meter readings."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=command.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.details)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for an invalid input or target, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf or ()))
    try:
        result = COMMANDS[args.command].run(spark, args)
    except (FileNotFoundError, FileExistsError, MissingColumnError, GateError) as exc:
        log.error("%s", exc)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.json:
        write_json_lines(result, args.json)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
