"""Deduplication of the payer feed to one current row per claim."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from claimlake.schemas import PAYER_CLAIMS

CLAIM_COLUMNS = [name for name in PAYER_CLAIMS.names if name != "feed_row_id"]

# Columns a later version of a claim may update. Changes to other dates and amounts are ignored.
UPDATABLE_COLUMNS = ("claim_status", "paid_amount", "loaded_at")

FIRST_ROW = "first_feed_row_id"
LAST_ROW = "last_feed_row_id"


def convert_feed_to_claims(feed_df: DataFrame) -> DataFrame:
    """Convert each feed row to a claim, using `feed_row_id` as both its first and last row ID."""
    row_id = col("feed_row_id")
    return feed_df.select(
        *CLAIM_COLUMNS, row_id.alias(FIRST_ROW), row_id.alias(LAST_ROW)
    )


def merge_claim_versions(
    claims_df: DataFrame, updatable: Collection[str] = UPDATABLE_COLUMNS
) -> DataFrame:
    """Merge the versions of each claim into one row.

    The `updatable` columns come from the latest version and the others from the earliest. The
    merge is associative, commutative and idempotent, so it is safe both to pre-aggregate a hot
    key and to replay a batch.
    """
    agg_exprs = (
        (
            max_by(name, LAST_ROW) if name in updatable else min_by(name, FIRST_ROW)
        ).alias(name)
        for name in CLAIM_COLUMNS
        if name != "claim_id"
    )
    return claims_df.groupBy("claim_id").agg(
        *agg_exprs, F.min(FIRST_ROW).alias(FIRST_ROW), F.max(LAST_ROW).alias(LAST_ROW)
    )


def get_current_claims(feed_df: DataFrame) -> DataFrame:
    """Return one current row per claim from the full feed."""
    return merge_claim_versions(convert_feed_to_claims(feed_df))
