"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import RELEASE_YEAR
from claimlake.errors import NameConflictError
from claimlake.functions.calendar import utc_now
from claimlake.history.log import ClaimHistory
from claimlake.ingest.release import CHUNK_ROWS, Release
from claimlake.ingest.reload import get_change_log
from claimlake.jobs.lock import exclusive_run
from claimlake.plans.dimensions import CalendarSpan
from claimlake.plans.star import Star
from claimlake.quality.gates import MART_MIN_ROWS
from claimlake.session import build_session
from claimlake.sources.csv_files import read_csv_records
from claimlake.sources.files import Folder
from claimlake.sources.warehouse import PRODUCTION, Warehouse

Handler = Callable[[Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Commands:
    """Subcommand registry for an argument parser."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, run: Handler, *option_groups: OptionGroup
    ) -> ArgumentParser:
        """Register a subcommand with the docstring of `run` as help text and return its parser."""
        parser = self._subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run)
        for add_options in (*option_groups, _add_session_options):
            add_options(parser)
        return parser


def assignment(text: str) -> tuple[str, str]:
    """Parse a `NAME=VALUE` argument."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def moment(text: str) -> datetime:
    """Parse an ISO timestamp, converting timezone-aware values to naive UTC."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _add_session_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("session")
    group.add_argument("--master", help="Spark master, unless spark-submit sets it")
    group.add_argument(
        "--conf", type=assignment, action="append", default=[], metavar="KEY=VALUE"
    )
    group.add_argument(
        "--now", type=moment, default=utc_now(), help="run time (default: now, UTC)"
    )
    group.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )


def get_spark_session(args: Namespace) -> SparkSession:
    """Return the active Spark session, or create one."""
    return SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )


def warehouse_options(parser: ArgumentParser) -> None:
    """Add options that select the warehouse."""
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse", required=True, metavar="ROOT", help="its root folder"
    )
    group.add_argument(
        "--target", default=PRODUCTION, help="environment (default: %(default)s)"
    )
    group.add_argument(
        "--schema-isolation",
        action="store_true",
        help="outside production, prefix the layer names with the target",
    )
    group.add_argument(
        "--catalog-prefix", default="", help="put before all its database names"
    )


def get_warehouse(args: Namespace) -> Warehouse:
    """Return the warehouse specified by `warehouse_options`."""
    return Warehouse(
        get_spark_session(args),
        args.warehouse,
        args.target,
        args.schema_isolation,
        args.catalog_prefix,
    )


def exclusive(run: Handler) -> Handler:
    """Wrap a command in the warehouse lock so it cannot write between another run's quality gates."""

    @wraps(run)
    def run_with_lock(args: Namespace) -> None:
        with exclusive_run(get_warehouse(args)):
            run(args)

    return run_with_lock


def calendar_options(parser: ArgumentParser) -> None:
    """Add options that set the range of the date dimension."""
    for option, default_date in {
        "--first-day": CalendarSpan.first,
        "--last-day": CalendarSpan.last,
    }.items():
        text = "of the date dimension (default: %(default)s)"
        parser.add_argument(
            option, type=date.fromisoformat, default=default_date, help=text
        )


def get_calendar_span(args: Namespace) -> CalendarSpan:
    """Return the date range specified by `calendar_options`."""
    return CalendarSpan(args.first_day, args.last_day)


def get_star_schema(args: Namespace) -> Star:
    """The models of the warehouse, for a command with the `calendar_options`."""
    return Star(get_warehouse(args), args.now, get_calendar_span(args))


def csv_options(parser: ArgumentParser) -> None:
    """Add options for a release's CSV path and data year."""
    parser.add_argument(
        "--csv", required=True, metavar="PATH", help="a file, folder or pattern"
    )
    parser.add_argument(
        "--year", type=int, default=RELEASE_YEAR, help="default: %(default)s"
    )


def release_options(parser: ArgumentParser) -> None:
    """Add the CSV options and the chunk limits for a trial load."""
    csv_options(parser)
    parser.add_argument(
        "--max-chunks", type=int, help="load only the first chunks, as a trial"
    )
    parser.add_argument(
        "--chunk-rows", type=int, default=CHUNK_ROWS, help="default: %(default)s"
    )


def get_release(args: Namespace) -> Release:
    """Read the release specified by `release_options`."""
    release = Release.of(read_csv_records(get_spark_session(args), args.csv, args.year))
    if args.max_chunks is None:
        return release
    return release.first_chunks(args.max_chunks, args.chunk_rows)


def minimum_options(parser: ArgumentParser) -> None:
    """Add the option that overrides a mart's minimum row count."""
    parser.add_argument(
        "--mart-min",
        type=_parse_mart_minimum,
        action="append",
        default=[],
        metavar="MART=ROWS",
        help="defaults: "
        + ", ".join(f"{mart}={min_rows}" for mart, min_rows in MART_MIN_ROWS.items()),
    )


def get_min_row_counts(args: Namespace) -> dict[str, int]:
    """Return the minimum row count per mart, applying `--mart-min` overrides to the defaults."""
    return MART_MIN_ROWS | dict(args.mart_min)


def _parse_mart_minimum(text: str) -> tuple[str, int]:
    mart, min_rows = assignment(text)
    if mart not in MART_MIN_ROWS:
        raise ArgumentTypeError(f"{mart} is not one of {', '.join(MART_MIN_ROWS)}")
    return mart, int(min_rows)


def change_log_option(parser: ArgumentParser) -> None:
    """Add the option for the claims change log path."""
    text = "the claims change log (default: the one that `reload` writes)"
    parser.add_argument("--changes", metavar="PATH", help=text)


def get_claim_history(args: Namespace) -> ClaimHistory:
    """Build the claim history from the raw claims and the change log at `--changes`."""
    warehouse = get_warehouse(args)
    change_log = get_change_log(warehouse, args.changes)
    return ClaimHistory(
        warehouse.read("raw_claims"), change_log.read(), change_log.is_applied
    )


def output_options(parser: ArgumentParser) -> None:
    """Add options for the output path, format and number of rows to print."""
    group = parser.add_argument_group("output")
    group.add_argument(
        "--output", metavar="PATH", help="write all rows to this new folder"
    )
    group.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    group.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def write_output(df: DataFrame, args: Namespace) -> None:
    """Write or print `df` according to `output_options`. Never overwrites an existing folder."""
    if not args.output:
        df.show(args.rows, truncate=False)
    elif Folder(df.sparkSession, args.output).exists():
        raise NameConflictError(f"{args.output} exists; name a new folder")
    else:
        df.write.format(args.format).options(**_CSV_WRITE_OPTIONS).save(args.output)
