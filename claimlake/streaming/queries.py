"""Named streaming queries: each loads all available data into a new table and returns the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import REPORT_TIME
from claimlake.history.log import ClaimHistory
from claimlake.operators.shaping import cast_to_report_types
from claimlake.plans import payer
from claimlake.plans.star import Star
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import open_feed
from claimlake.streaming import claim_merge, claim_streams, payer_merge, payer_monitors
from claimlake.streaming.resync import resync_staging


def claim_changes_sync_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the change log into an empty staging table and return the result."""
    table = StoredTable.scratch(spark, claim_merge.STAGING_TABLE)
    changes = open_feed(spark, path, "claim_changes")
    claim_streams.sync_claims(changes, table).awaitTermination()
    return cast_to_report_types(table.read().select(*claim_merge.CLAIM_COLUMNS))


def claim_changes_merge(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Merge the full change log in one batch into a staging table seeded with all raw claims."""
    table = _build_merged_staging(ClaimHistory.read(spark, path), now)
    return cast_to_report_types(table.read().select(*claim_merge.CLAIM_COLUMNS))


def claim_changes_null_safe_merge(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Merge into staging with null-safe keys, so a null place of service causes no duplicates."""
    table = _build_merged_staging(
        ClaimHistory.read(spark, path), now, null_safe_keys=True
    )
    return cast_to_report_types(table.read().select(*claim_merge.CLAIM_COLUMNS))


def staging_resync(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Repair the merged staging table and return the keys that had drifted from the source."""
    history = ClaimHistory.read(spark, path)
    return resync_staging(_build_merged_staging(history, now), history, now)


def claims_append_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return every claim row inserted by the change log, with its original values."""
    table = StoredTable.scratch(spark, claim_streams.NEW_CLAIMS_TABLE)
    changes = open_feed(spark, path, "claim_changes")
    claim_streams.append_new_claims(changes, table).awaitTermination()
    return cast_to_report_types(table.read())


def live_payment_totals_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return raw claim totals per year and state with the change log applied."""
    table = StoredTable.scratch(spark, claim_streams.LIVE_TOTALS_TABLE)
    changes = open_feed(spark, path, "claim_changes")
    claim_streams.track_payment_totals(
        changes, table, Star.at(spark, path)
    ).awaitTermination()
    return cast_to_report_types(claim_streams.read_current_totals(table))


def payer_claims_merge_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per payer claim, with its latest status, paid amount and delivery time."""
    table = StoredTable.scratch(spark, payer_merge.CURRENT_CLAIMS_TABLE)
    feed = open_feed(spark, path, "payer_claims")
    payer_merge.merge_payer_feed(feed, table).awaitTermination()
    return cast_to_report_types(table.read().select(*payer.CLAIM_COLUMNS))


def payer_claims_insert_only_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return the first delivered version of each payer claim."""
    table = StoredTable.scratch(spark, payer_merge.FIRST_DELIVERIES_TABLE)
    feed = open_feed(spark, path, "payer_claims")
    payer_merge.merge_payer_feed(feed, table, insert_only=True).awaitTermination()
    return cast_to_report_types(table.read().select(*payer.CLAIM_COLUMNS))


def payer_feed_hourly_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return the payer feed's row, claim and file counts and billed amount per delivery hour."""
    table = StoredTable.scratch(spark, payer_monitors.HOURLY_TABLE)
    feed = open_feed(spark, path, "payer_claims")
    payer_monitors.monitor_deliveries(feed, table).awaitTermination()
    return cast_to_report_types(table.read())


def approx_monthly_members_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return the feed's row count and approximate distinct member count per service month."""
    table = StoredTable.scratch(spark, payer_monitors.MEMBERS_TABLE)
    feed = open_feed(spark, path, "payer_claims")
    payer_monitors.estimate_monthly_members(feed, table).awaitTermination()
    return table.read()


def _build_merged_staging(
    history: ClaimHistory, now: datetime, null_safe_keys: bool = False
) -> StoredTable:
    table = StoredTable.scratch(history.base.sparkSession, claim_merge.MERGED_TABLE)
    claim_merge.seed_staging(table, history.base)
    claim_merge.merge_backlog(table, history.changes, now, null_safe_keys)
    return table
