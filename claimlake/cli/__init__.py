"""Command-line interface. Exits with 0 on success, 1 on failure and 2 on a usage error."""

import argparse
import logging
from collections.abc import Sequence

from claimlake.cli import checks, loading, models, reports, streams, versions
from claimlake.cli.options import Commands
from claimlake.errors import ClaimlakeError

log = logging.getLogger("claimlake")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "claimlake", description="A claims warehouse on Spark."
    )
    commands = Commands(parser)
    for module in (loading, models, checks, streams, versions, reports):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse `argv` and run the command, logging any `ClaimlakeError` without a traceback."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(args.log_level)
    try:
        args.run(args)
    except ClaimlakeError as error:
        log.error("%s", error)
        return 1
    return 0
