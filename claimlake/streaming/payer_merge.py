"""Upsert the append-only payer feed into a table with one row per claim."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.plans.payer import (
    CLAIM_COLUMNS,
    FIRST_ROW,
    LAST_ROW,
    UPDATABLE_COLUMNS,
    convert_feed_to_claims,
    merge_claim_versions,
)
from claimlake.schemas import BIGINT, PAYER_CLAIMS, column
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import Feed
from claimlake.streaming.runner import start_merge_stream

CURRENT_CLAIMS_TABLE = "payer_claims_current"
FIRST_DELIVERIES_TABLE = "payer_claims_as_first_delivered"

# Claims settle within months of the service date, so a batch does not rewrite older quarterly
# partitions.
CLAIMS_DEFINITION = Definition(
    StructType(
        [
            *(PAYER_CLAIMS[name] for name in CLAIM_COLUMNS),
            column(FIRST_ROW, BIGINT, "The feed row that first delivered the claim"),
            column(LAST_ROW, BIGINT, "The last feed row merged into the claim"),
        ]
    ),
    "The payer feed with one row per claim",
    part_by="concat(year(service_date), 'q', quarter(service_date))",
    bucket_by="claim_id",
)


def merge_deliveries(
    table: StoredTable,
    batch: DataFrame,
    updatable: Collection[str] = UPDATABLE_COLUMNS,
    **marks
) -> None:
    """Upsert feed rows in one commit, rewriting only partitions where an existing claim changes.

    Only the buckets of the incoming claims are scanned for matches. If `updatable` is empty,
    existing claims are skipped, unless the batch has an earlier feed row for them, and new claims
    are appended.
    """
    incoming_df = convert_feed_to_claims(batch)
    read_version = table.latest()
    if table.snapshot(read_version).row_count == 0:
        table.append(merge_claim_versions(incoming_df, updatable), **marks)
        return
    join_keys = ["claim_id"]
    first_rows_df = materialize_for_join(
        incoming_df.groupBy(join_keys).agg(F.min(FIRST_ROW).alias("arriving"))
    )
    matched_df = lookup_join(
        table.read(parts=table.buckets_of(first_rows_df)),
        first_rows_df,
        join_keys,
        "inner",
    )
    needs_update = lit(True) if updatable else col("arriving") < col(FIRST_ROW)
    partitions = table.parts_of(matched_df.filter(needs_update))
    if not updatable:
        incoming_df = lookup_join(
            incoming_df,
            matched_df.filter(~needs_update).select(join_keys),
            join_keys,
            "left_anti",
        )
    target_df = table.read(parts=partitions)
    merged_df = merge_claim_versions(
        lookup_join(target_df, first_rows_df, join_keys, "left_semi").union(
            incoming_df
        ),
        updatable,
    )
    unchanged_df = lookup_join(target_df, first_rows_df, join_keys, "left_anti")
    table.replace_parts(
        unchanged_df.unionByName(merged_df), partitions, read_version, **marks
    )


def merge_payer_feed(
    feed: Feed, table: StoredTable, hourly: bool = False, insert_only: bool = False
) -> StreamingQuery:
    """Maintain one row per claim; later rows update status and payment unless `insert_only`."""
    table.create(CLAIMS_DEFINITION)
    merge_batch = partial(
        merge_deliveries, table, updatable=() if insert_only else UPDATABLE_COLUMNS
    )
    return start_merge_stream(feed.stream(), table, merge_batch, hourly)
