"""Detect and repair drift between a staging table and the raw claims.

Merges match on keys, whereas the raw claims are a multiset of rows. The two therefore diverge on
duplicate keys, null places of service, and any changes that a stale stream has missed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from claimlake.functions.calendar import timestamp_ntz_literal
from claimlake.history.log import END_OF_LOG, ClaimHistory
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint
from claimlake.sources.stored import StoredTable
from claimlake.streaming.claim_merge import (
    BACKLOG,
    CLAIM_COLUMNS,
    KEY,
    RAW_TO_STAGING_COLUMNS,
    LogExtent,
    get_bootstrap_marks,
)


def resync_staging(
    table: StoredTable, history: ClaimHistory, now: datetime, repair: bool = True
) -> DataFrame:
    """Return `find_drifted_keys` for a staging table against the claims with the full log applied.

    With `repair`, a single commit replaces those keys' rows with the source rows and advances the
    table's offset to the end of the log, so later merges apply only newer changes.
    """
    source_df = history.at(END_OF_LOG).withColumnsRenamed(RAW_TO_STAGING_COLUMNS)
    read_version = table.latest()
    drift_df = checkpoint(find_drifted_keys(source_df, table.read()))
    if not repair:
        return drift_df
    partitions = table.parts_of(drift_df)
    marks = get_bootstrap_marks(history.changes)
    if partitions or marks.get(BACKLOG) != LogExtent.marked(table, BACKLOG):
        keys_df = materialize_for_join(drift_df.select(*KEY))
        unchanged_df = lookup_join(
            table.read(parts=partitions), keys_df, KEY, "left_anti", match_nulls=True
        )
        repaired_df = lookup_join(
            source_df, keys_df, KEY, "left_semi", match_nulls=True
        )
        timestamped_df = repaired_df.withColumn(
            "stream_processed_at", timestamp_ntz_literal(now)
        )
        output_df = unchanged_df.unionByName(timestamped_df, allowMissingColumns=True)
        table.replace_parts(output_df, partitions, read_version, **marks)
    return drift_df


def find_drifted_keys(source_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Return the keys whose rows differ, with source, staging, missing and surplus row counts."""
    in_source = col("in_source")
    in_staging = col("in_staging")
    combined_df = source_df.select(*CLAIM_COLUMNS, lit(True).alias("in_source")).union(
        staging_df.select(*CLAIM_COLUMNS, lit(False))
    )
    return (
        combined_df.groupBy(*CLAIM_COLUMNS)
        .agg(
            count_if(in_source).alias("in_source"),
            count_if(~in_source).alias("in_staging"),
        )
        .groupBy(*KEY)
        .agg(
            F.sum(in_source).alias("source_rows"),
            F.sum(in_staging).alias("staging_rows"),
            F.sum(greatest(in_source - in_staging, lit(0))).alias("missing_rows"),
            F.sum(greatest(in_staging - in_source, lit(0))).alias("surplus_rows"),
        )
        .filter("missing_rows + surplus_rows > 0")
    )
