"""Streaming metrics for the payer feed.

Rows can arrive months late and must still be counted in their event-time hour or month, so neither
stream uses a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, StructType

from claimlake.functions.calendar import hour_start
from claimlake.functions.sketches import estimate_distinct_count, distinct_sketch
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.schemas import BIGINT, TIMESTAMP_NTZ, PAYER_CLAIMS, column
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import Feed
from claimlake.streaming.runner import is_new_batch, start_merge_stream, start_stream

_HOUR_FIELD = column("hour_start", TIMESTAMP_NTZ, "Clock hour of the delivery")
_FEED_ROWS_FIELD = column("feed_rows", BIGINT, "Rows delivered, repeats included")
_BILLED_TOTAL_FIELD = column(
    "billed_total", DecimalType(32, 2), "Dollars billed in these rows"
)

HOURLY_TABLE = "payer_feed_hourly"
HOURLY_DEFINITION = Definition(
    StructType(
        [
            _HOUR_FIELD,
            _FEED_ROWS_FIELD,
            column("claims", BIGINT, "Distinct claims"),
            column("source_files", BIGINT, "Distinct files"),
            _BILLED_TOTAL_FIELD,
        ]
    ),
    "What the payers delivered in each hour",
)

LEDGER_DEFINITION = Definition(
    StructType(
        [
            _HOUR_FIELD,
            PAYER_CLAIMS["claim_id"],
            PAYER_CLAIMS["source_file_name"],
            _FEED_ROWS_FIELD,
            _BILLED_TOTAL_FIELD,
        ]
    ),
    "Which claims and files each hour has seen",
    part_by="trunc(hour_start, 'month')",
)

MEMBERS_TABLE = "payer_members_monthly"
MEMBERS_DEFINITION = Definition(
    StructType(
        [
            column("month_start", DateType(), "Month of the service"),
            _FEED_ROWS_FIELD,
            column("approx_members", BIGINT, "Estimated distinct members served"),
        ]
    ),
    "Members served in each month",
)


def monitor_deliveries(
    feed: Feed, table: StoredTable, hourly: bool = False
) -> StreamingQuery:
    """Maintain exact row, claim and file counts and the billed amount per delivery hour.

    Exact distinct counts require retaining every hour's claims indefinitely. That is too large for
    streaming state, so each batch is appended to a ledger table and only the affected hours are
    recomputed. Recomputation is idempotent, so a failure between the two commits is safe.
    """
    table.create(HOURLY_DEFINITION)
    ledger = StoredTable(table.spark, f"{table.path}/ledger/{table.latest().epoch}")
    ledger.create(LEDGER_DEFINITION)
    hour_key = [_HOUR_FIELD.name]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(ledger, batch_id):
            entries_df = batch_df.groupBy(
                *hour_key, "claim_id", "source_file_name"
            ).agg(
                count("*").alias("feed_rows"),
                F.sum("billed_amount").alias("billed_total"),
            )
            ledger.append(entries_df, batch_id=batch_id)
        hours_df = materialize_for_join(batch_df.select(hour_key).distinct())
        entries_df = lookup_join(
            ledger.read(parts=ledger.parts_of(hours_df)),
            hours_df,
            hour_key,
            "left_semi",
        )
        unchanged_df = lookup_join(table.read(), hours_df, hour_key, "left_anti")
        table.replace(
            unchanged_df.unionByName(_aggregate_by_hour(entries_df)), batch_id=batch_id
        )

    deliveries_df = feed.stream().dropna(subset="loaded_at")
    stream_df = deliveries_df.withColumn(_HOUR_FIELD.name, hour_start(col("loaded_at")))
    return start_merge_stream(stream_df, table, process_batch, hourly)


def estimate_monthly_members(
    feed: Feed, table: StoredTable, hourly: bool = False
) -> StreamingQuery:
    """Estimate distinct members per service month, with one sketch per month in streaming state."""
    table.create(MEMBERS_DEFINITION)
    monthly_df = (
        feed.stream()
        .dropna(subset="service_date")
        .groupBy(trunc("service_date", "month").alias("month_start"))
        .agg(
            count("*").alias("feed_rows"),
            estimate_distinct_count(distinct_sketch("member_id")).alias(
                "approx_members"
            ),
        )
    )

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> int:
        return table.replace(batch_df, batch_id=batch_id).row_count

    return start_stream(
        monthly_df, table, overwrite_table, hourly, output_mode="complete"
    )


def _aggregate_by_hour(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(_HOUR_FIELD.name).agg(
        F.sum("feed_rows").alias("feed_rows"),
        count_distinct("claim_id").alias("claims"),
        count_distinct("source_file_name").alias("source_files"),
        F.sum("billed_total").alias("billed_total"),
    )
