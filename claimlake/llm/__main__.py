"""`python -m claimlake.llm QUERY --tables FOLDER` runs one corpus query."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial, update_wrapper

from claimlake.cli import options, run_command
from claimlake.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus query, print or write its rows, and return the exit status."""
    parser = ArgumentParser(
        "claimlake.llm", description="Prepare a corpus for training."
    )
    commands = options.Commands(parser)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            run = update_wrapper(partial(_run_query, query), query)
            command = commands.add(name, run, options.output_options)
            command.add_argument(
                "--tables", required=True, help="folder of the Parquet tables"
            )
    return run_command(parser, argv)


def _run_query(query, args) -> None:
    options.deliver(query(options.session_of(args), args.tables), args)


if __name__ == "__main__":
    raise SystemExit(main())
