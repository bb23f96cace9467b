"""Commands that set up and fill the raw layer."""

from argparse import Namespace

from claimlake.cli import options
from claimlake.cli.options import Commands, session_of, warehouse_of, warehouse_options
from claimlake.errors import MissingInput
from claimlake.ingest import inspection, raw_tables
from claimlake.ingest.load import LoadMode, load_release
from claimlake.ingest.release import Release
from claimlake.ingest.reload import reload_year
from claimlake.jobs.lock import exclusive_run
from claimlake.schemas import RAW_TABLES
from claimlake.sources.csv_files import read_csv_records
from claimlake.sources.tables import TableFolder


def add_commands(commands: Commands) -> None:
    """Register the commands of this module."""
    parser = commands.add("create-tables", create_tables, warehouse_options)
    parser.add_argument("--table", choices=RAW_TABLES, help="only this table")
    parser.add_argument(
        "--drop-first", action="store_true", help="start from empty tables"
    )
    parser.add_argument("--force", action="store_true", help="confirm --drop-first")
    parser.add_argument(
        "--dry-run", action="store_true", help="only list the definitions"
    )

    parser = commands.add("import-tables", import_tables, warehouse_options)
    parser.add_argument(
        "--source", required=True, help="folder with a <table>.parquet for each"
    )

    parser = commands.add("inspect", inspect_release, options.csv_options)
    parser.add_argument(
        "--rows", type=int, default=100, help="findings to print of each kind"
    )

    parser = commands.add("ingest", ingest, warehouse_options, options.release_options)
    parser.add_argument(
        "--mode",
        choices=[mode.value for mode in LoadMode],
        default=LoadMode.REPLACE.value,
        help="replace everything (default), replace only this year, or add to what is there",
    )

    commands.add("reload", reload, warehouse_options, options.release_options)


def create_tables(args: Namespace) -> None:
    """Create the raw tables that are missing and report their rows."""
    names = [args.table] if args.table else list(RAW_TABLES)
    if args.dry_run:
        print(*map(raw_tables.describe_raw_table, names), sep="\n\n")
        return
    warehouse = warehouse_of(args)
    with exclusive_run(warehouse):
        _print_counts(
            raw_tables.create_raw_tables(warehouse, names, args.drop_first, args.force)
        )


@options.exclusive
def import_tables(args: Namespace) -> None:
    """Copy the input tables of a Parquet folder into the raw layer."""
    source = TableFolder(session_of(args), args.source)
    if not (names := source.names()):
        raise MissingInput(f"There are no input tables in {args.source}")
    _print_counts(raw_tables.import_raw_tables(warehouse_of(args), source, names))


def inspect_release(args: Namespace) -> None:
    """Show a release's missing and new columns and its bad cells, without loading it."""
    records = read_csv_records(session_of(args), args.csv, args.year)
    drift = inspection.schema_drift(records, read_quotes=True).filter(
        "status != 'present'"
    )
    for findings in (drift, inspection.cell_violations(Release.of(records).cells())):
        findings.orderBy("file_name", "column_name").show(args.rows, truncate=False)


@options.exclusive
def ingest(args: Namespace) -> None:
    """Load one year's CSV release into the three raw tables."""
    release = options.release_of(args)
    mode = LoadMode(args.mode)
    audits = load_release(warehouse_of(args), release, args.now.date(), mode)
    _print_counts({audit.table_name: audit.rows_after for audit in audits})


@options.exclusive
def reload(args: Namespace) -> None:
    """Replace one year of the raw tables and log what changed, for the streams and merges."""
    logged = reload_year(
        warehouse_of(args), options.release_of(args), args.year, args.now
    )
    print(f"{logged} claim changes logged")


def _print_counts(rows_by_table: dict[str, int]) -> None:
    for name, rows in rows_by_table.items():
        print(f"{name}: {rows} rows")
