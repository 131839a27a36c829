"""The command line: run named queries, look up traces, query stored tables and start streaming jobs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence

from tilltrace.cli import batch, stream
from tilltrace.runtime.session import build_session


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def add_session_options(parser: argparse.ArgumentParser) -> None:
    """Add the `--master` and `--conf` options that configure the Spark session."""
    parser.add_argument(
        "--master",
        default=os.environ.get("TILLTRACE_MASTER"),
        help="the Spark cluster (default: $TILLTRACE_MASTER, else what spark-submit names)",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand except `list` sets a `run(spark, args)` handler."""
    parser = argparse.ArgumentParser(prog="tilltrace", description=__doc__)
    add_session_options(parser)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")
    batch.add_commands(subparsers.add_parser)
    stream.add_command(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        batch.list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tilltrace").setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.conf)), args)
