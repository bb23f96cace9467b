"""Commands that hand data to the dashboard and to analysts."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime
from typing import Any

from claimlake.cli import options
from claimlake.cli.options import Commands, warehouse_of, warehouse_options
from claimlake.dashboard.extract import EXTRACT_TABLE, refresh_extract
from claimlake.dashboard.views import WHOLE, View
from claimlake.errors import ClaimlakeError
from claimlake.named import NAMED_QUERIES
from claimlake.plans.star import Star
from claimlake.sources.warehouse import REPORTS

# How a parameter is read from text, by its type; numbers, lists and mappings are given as JSON.
_READERS = {str: str, date: date.fromisoformat, datetime: options.moment}


def add_commands(commands: Commands) -> None:
    """Register the commands of this module."""
    parser = commands.add("extract", extract, warehouse_options)
    parser.add_argument(
        "--year", type=int, help="limit the extract to this release year"
    )

    commands.add("queries", list_queries)

    parser = commands.add("query", run_query, options.output_options)
    parser.add_argument(
        "name", choices=NAMED_QUERIES, metavar="NAME", help="see `queries`"
    )
    parser.add_argument(
        "--tables", required=True, help="a warehouse root or a Parquet folder"
    )
    parser.add_argument(
        "--set",
        type=options.assignment,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    visuals = parser.add_argument_group("dashboard visuals")
    visuals.add_argument(
        "--slice",
        type=options.assignment,
        action="append",
        default=[],
        metavar="ATTRIBUTE=VALUE",
        help="keep only such facts; repeat an attribute to allow several values",
    )
    visuals.add_argument(
        "--as-user", metavar="ADDRESS", help="show only what this user may see"
    )


def extract(args: Namespace) -> None:
    """Replace the flat table that the dashboard imports."""
    warehouse = warehouse_of(args)
    rows = refresh_extract(
        Star(warehouse), warehouse.table(REPORTS, EXTRACT_TABLE), args.year
    )
    print(f"{EXTRACT_TABLE}: {rows} rows")


def list_queries(_: Namespace) -> None:
    """List the named queries with their parameters."""
    for name, query in NAMED_QUERIES.items():
        print(
            f"{name}({', '.join(_parameters(query))})\n    {query.__doc__.splitlines()[0]}"
        )


def run_query(args: Namespace) -> None:
    """Run a named query and print or write its rows."""
    query = NAMED_QUERIES[args.name]
    types = _parameters(query)
    clock = {"now": args.now, "load_date": args.now.date(), "run_date": args.now.date()}
    values = {name: value for name, value in clock.items() if name in types}
    if (view := _view_of(args)) != WHOLE:
        if "view" not in types:
            raise ClaimlakeError(
                f"{args.name} cannot be sliced or restricted to a user"
            )
        values["view"] = view
    for name, text in args.set:
        if name not in types.keys() - {"view"}:
            raise ClaimlakeError(f"{args.name} has no parameter {name} to set")
        try:
            values[name] = _READERS.get(types[name], json.loads)(text)
        except ValueError as error:
            raise ClaimlakeError(
                f"{text!r} is not a value for {name}: {error}"
            ) from error
    options.deliver(query(options.session_of(args), args.tables, **values), args)


def _view_of(args: Namespace) -> View:
    slicers: dict[str, list[str]] = {}
    for attribute, value in args.slice:
        slicers.setdefault(attribute, []).append(value)
    return View(slicers, args.as_user)


def _parameters(query: Callable) -> dict[str, Any]:
    """The types of a query's parameters after the session and the path."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.annotation for parameter in parameters}
