"""Commands that read, compare, copy and restore versions of stored tables."""

from argparse import ArgumentParser, Namespace
from dataclasses import replace
from itertools import islice

from claimlake.cli import options
from claimlake.cli.options import (
    Commands,
    moment,
    output_options,
    get_warehouse,
    warehouse_options,
)
from claimlake.errors import ClaimlakeError, ConfirmationRequiredError
from claimlake.history import audits, recovery
from claimlake.sources.stored import StoredTable
from claimlake.sources.warehouse import RAW

RAW_CLAIMS_TABLE = f"{RAW}.raw_claims"


def add_commands(commands: Commands) -> None:
    """Register the table versioning commands."""
    parser = commands.add("versions", list_versions, _add_table_options)
    parser.add_argument("--rows", type=int, default=20, help="newest versions to print")

    parser = commands.add("read", read, _add_table_options, output_options)
    parser.add_argument("--at", type=moment, help="as it was at this time")

    parser = commands.add("diff-claims", diff_claims, warehouse_options, output_options)
    parser.add_argument(
        "--since", type=moment, required=True, help="time of the older version"
    )
    parser.add_argument(
        "--load-dates", action="store_true", help="count new load dates as changes"
    )

    parser = commands.add("copy", copy, _add_table_options, _add_replay_option)
    parser.add_argument("copy", metavar="LAYER.COPY")
    parser.add_argument("--at", type=moment, help="as it was at this time")
    parser.add_argument("--note", required=True, help="why the copy was taken")

    parser = commands.add("rollback", rollback, _add_table_options, _add_replay_option)
    parser.add_argument(
        "--to", type=moment, required=True, help="time of the version to restore"
    )

    parser = commands.add("drop", drop, _add_table_options)
    parser.add_argument("--force", action="store_true", help="confirm the drop")

    commands.add("undrop", undrop, _add_table_options)

    parser = commands.add("clone", clone, warehouse_options)
    parser.add_argument("sandbox", metavar="ROOT", help="root folder of the clone")


def list_versions(args: Namespace) -> None:
    """List a table's versions, newest first."""
    for version in islice(_get_table(args, args.table).versions(), args.rows):
        row_count = version.snapshot.row_count if version.snapshot else 0
        print(
            f"{version.number:>6}  {version.committed_at}  {version.operation:<14}{row_count} rows"
        )


def read(args: Namespace) -> None:
    """Print or export a table, optionally as of a timestamp."""
    table = _get_table(args, args.table)
    options.write_output(
        recovery.read_as_of(table, args.at, args.now) if args.at else table.read(), args
    )


def diff_claims(args: Namespace) -> None:
    """Diff the raw claims against an earlier snapshot to find inserts, deletes and updates."""
    table = _get_table(args, RAW_CLAIMS_TABLE)
    before_df = recovery.read_as_of(table, args.since, args.now)
    options.write_output(
        audits.diff_snapshots(before_df, table.read(), args.load_dates), args
    )


def copy(args: Namespace) -> None:
    """Clone the current or an earlier version of a table into a new table."""
    if args.changes and args.table != RAW_CLAIMS_TABLE:
        raise ClaimlakeError(f"The change log describes {RAW_CLAIMS_TABLE} only")
    source = (
        options.get_claim_history(args)
        if args.changes
        else _get_table(args, args.table)
    )
    created = recovery.clone_version(
        source, _get_table(args, args.copy), args.note, args.now, args.at
    )
    print(
        f"{args.copy} was made"
        if created
        else f"{args.copy} exists and was left as it is"
    )


@options.exclusive
def rollback(args: Namespace) -> None:
    """Roll back a table to an earlier version; the replaced version stays readable."""
    if args.changes and args.table == RAW_CLAIMS_TABLE:
        raise ClaimlakeError(
            f"The change log builds on {RAW_CLAIMS_TABLE}; roll back a copy of it"
        )
    history = options.get_claim_history(args) if args.changes else None
    row_count = recovery.roll_back(
        _get_table(args, args.table), args.to, args.now, history
    )
    print(f"{args.table}: {row_count} rows restored")


@options.exclusive
def drop(args: Namespace) -> None:
    """Drop a table without deleting its files."""
    if not args.force:
        raise ConfirmationRequiredError(f"Dropping {args.table} needs --force")
    _get_table(args, args.table).drop()


@options.exclusive
def undrop(args: Namespace) -> None:
    """Restore a table that was dropped within the retention period."""
    print(
        f"{args.table}: {recovery.undrop(_get_table(args, args.table), args.now)} rows restored"
    )


def clone(args: Namespace) -> None:
    """Make a sandbox with its own copy of every table of the warehouse."""
    warehouse = get_warehouse(args)
    sandbox = replace(warehouse, root=args.sandbox, in_catalog=False)
    for layer, name in warehouse.clone_into(sandbox):
        print(f"{layer}.{name}")


def _add_table_options(parser: ArgumentParser) -> None:
    warehouse_options(parser)
    parser.add_argument(
        "table", metavar="LAYER.TABLE", help=f"such as {RAW_CLAIMS_TABLE}"
    )


def _add_replay_option(parser: ArgumentParser) -> None:
    text = "work the version out from the raw claims and this change log"
    parser.add_argument("--changes", metavar="PATH", help=text)


def _get_table(args: Namespace, qualified_name: str) -> StoredTable:
    layer, _, name = qualified_name.partition(".")
    return get_warehouse(args).table(layer, name)
