"""Named time travel queries over the raw claims at a given path."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimlake.defaults import REPORT_TIME
from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.history import audits
from claimlake.history.log import (
    BEFORE_LOG,
    COPIES,
    ClaimHistory,
    validate_within_retention,
)
from claimlake.history.recovery import clone_version, roll_back
from claimlake.operators.shaping import union_labelled, cast_to_report_types
from claimlake.sources.stored import StoredTable

ONE_DAY = timedelta(days=1)
RESTORE_POINT = datetime(2024, 1, 15, 1, 57)


def claims_as_of_offset(
    spark: SparkSession,
    path: str,
    seconds_ago: int = 86_400,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the claims table as of `seconds_ago`, which must be within the retention window."""
    as_of = now - timedelta(seconds=seconds_ago)
    validate_within_retention(as_of, now)
    return cast_to_report_types(ClaimHistory.read(spark, path).at(as_of))


def claims_as_of_timestamp(
    spark: SparkSession, path: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Return the row count and latest load date of the claims table as of `moment`."""
    profile = audits.profile_version(
        ClaimHistory.read(spark, path).entries_at(copies=moment)
    )
    return profile.select(
        timestamp_ntz_literal(moment).alias("as_of"), "row_count", "latest_load_date"
    )


def claims_before_statement(
    spark: SparkSession, path: str, statement_id: int | None = None
) -> DataFrame:
    """Return the row count and payment per year just before a statement.

    Defaults to the statement that deleted the most rows.
    """
    return cast_to_report_types(
        audits.summarize_before_statement(ClaimHistory.read(spark, path), statement_id)
    )


def claims_version_history(spark: SparkSession, path: str) -> DataFrame:
    """List every version of the claims table with its statement's change metrics."""
    return cast_to_report_types(
        audits.get_statement_history(ClaimHistory.read(spark, path))
    )


def claims_snapshot_drift(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compare current row counts and payments per year with those from 24 hours ago."""
    return cast_to_report_types(
        audits.compute_version_drift(ClaimHistory.read(spark, path), now - ONE_DAY, now)
    )


def claims_added_since_yesterday(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the claim keys that are present now but were not 24 hours ago."""
    return audits.find_added_claims(ClaimHistory.read(spark, path), now - ONE_DAY, now)


def claims_kept_since_yesterday(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the claim keys present both now and 24 hours ago."""
    return audits.find_retained_claims(
        ClaimHistory.read(spark, path), now - ONE_DAY, now
    )


def claims_change_feed(
    spark: SparkSession,
    path: str,
    since: datetime = BEFORE_LOG,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the net inserts, deletes and update pairs between two versions of the claims table."""
    return cast_to_report_types(
        audits.build_change_feed(ClaimHistory.read(spark, path), since, now)
    )


def claims_snapshot_copy(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Clone yesterday's claims and return row counts per year for the clone and production."""
    history = ClaimHistory.read(spark, path)
    clone = StoredTable.scratch(spark, "raw_claims_before_bad_load")
    clone_version(
        history, clone, "Raw claims before the last day's loads", now, now - ONE_DAY
    )
    sources = {
        "prod": history.entries_at(copies=now),
        "before_bad_load": _with_unit_copies(clone.read()),
    }
    return (
        union_labelled(sources, "source_name")
        .groupBy("source_name", "data_year")
        .agg(F.sum(COPIES).alias("row_count"))
        .filter("row_count > 0")
    )


def claims_rollback(
    spark: SparkSession,
    path: str,
    moment: datetime = RESTORE_POINT,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Dry-run a rollback on a clone of the claims table, profiling it before and after."""
    history = ClaimHistory.read(spark, path)
    table = StoredTable.scratch(spark, "raw_claims")
    clone_version(history, table, "Raw claims for rehearsing a rollback", now)
    previous_snapshot = table.snapshot()
    roll_back(table, moment, now, history)
    stages = {
        "before_rollback": _with_unit_copies(table.read(previous_snapshot)),
        "target_version": history.entries_at(copies=moment),
        "after_rollback": _with_unit_copies(table.read()),
    }
    profiles = {
        stage: audits.profile_version(entries) for stage, entries in stages.items()
    }
    return cast_to_report_types(union_labelled(profiles, "stage"))


def _with_unit_copies(rows: DataFrame) -> DataFrame:
    return rows.withColumn(COPIES, lit(1))
