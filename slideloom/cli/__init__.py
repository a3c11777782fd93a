"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from slideloom.cli import learning, preparation, viewing
from slideloom.runtime import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its (spark, args) handler in `run`."""
    parser = argparse.ArgumentParser(
        prog="slideloom", description="Whole-slide image analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*preparation.COMMANDS, *learning.COMMANDS, *viewing.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.name, **option.details)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slideloom").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
