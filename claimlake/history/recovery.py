"""Clone and restore past versions of a stored table.

A past version is either read from the table's published snapshots or materialized from a change
log, which can reconstruct any point in time.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from claimlake.errors import GateFailed, MissingInputError
from claimlake.history.audits import net_row_count
from claimlake.history.log import COPIES, ClaimHistory, validate_within_retention
from claimlake.ingest.raw_tables import RAW_TABLE_DEFINITIONS
from claimlake.sources.stored import RESTORE, UNDROP, Snapshot, StoredTable, Version

History = StoredTable | ClaimHistory


def clone_version(
    source: History,
    target: StoredTable,
    comment: str,
    now: datetime,
    as_of: datetime | None = None,
) -> bool:
    """Deep clone the version at `as_of` (the current version by default) into `target`.

    The clone has its own data files, so it is independent of the source. Returns False without
    making changes if the target already exists.
    """
    as_of = as_of or now
    validate_within_retention(as_of, now)
    latest = target.latest()
    if latest.snapshot is not None:
        return False
    if isinstance(source, StoredTable):
        snapshot = source.snapshot(get_version_as_of(source, as_of))
        df = source.read(snapshot)
        definition = snapshot.definition
    else:
        df = source.at(as_of)
        definition = RAW_TABLE_DEFINITIONS["raw_claims"]
    target.publish(
        target.stage(df, replace(definition, comment=comment)), "copy", latest
    )
    return True


def roll_back(
    table: StoredTable,
    as_of: datetime,
    now: datetime,
    history: ClaimHistory | None = None,
) -> int:
    """Restore the version at `as_of` as the current version, even if the table has been dropped.

    The replaced version remains readable. Returns the restored row count, or raises
    `GateFailed` without publishing if it differs from the target version's count.
    """
    validate_within_retention(as_of, now)
    latest = table.latest()
    if history:
        snapshot = table.stage(history.at(as_of), RAW_TABLE_DEFINITIONS["raw_claims"])
        (expected_count,) = (
            history.entries_at(copies=as_of).agg(net_row_count(COPIES)).first()
        )
    else:
        snapshot = table.snapshot(get_version_as_of(table, as_of))
        expected_count = snapshot.row_count
    return _restore(table, snapshot, expected_count, RESTORE, latest)


def undrop(table: StoredTable, now: datetime) -> int:
    """Restore a table dropped within the retention window and return its row count."""
    versions = table.versions()
    latest = next(versions, None)
    if latest is None or latest.snapshot is not None:
        raise MissingInputError(f"There is no dropped table at {table.path}")
    validate_within_retention(latest.committed_at, now)
    snapshot = table.snapshot(next(versions))
    return _restore(table, snapshot, snapshot.row_count, UNDROP, latest)


def read_as_of(table: StoredTable, as_of: datetime, now: datetime) -> DataFrame:
    """Read a table as of a timestamp within the retention window."""
    validate_within_retention(as_of, now)
    return table.read(table.snapshot(get_version_as_of(table, as_of)))


def get_version_as_of(table: StoredTable, as_of: datetime) -> Version:
    """Return the latest version committed at or before `as_of`."""
    for version in table.versions():
        if version.committed_at <= as_of:
            return version
    raise MissingInputError(f"There was no table at {table.path} yet at {as_of}")


def _restore(
    table: StoredTable,
    snapshot: Snapshot,
    expected: int,
    operation: str,
    parent_version: Version,
) -> int:
    actual = table.read(snapshot).count()
    if actual != expected:
        message = (
            f"{table.path} was not restored: {actual} rows found, {expected} expected"
        )
        raise GateFailed(message, abs(expected - actual))
    table.publish(snapshot, operation, parent_version)
    return actual
