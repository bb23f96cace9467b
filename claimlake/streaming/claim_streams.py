"""Streaming consumers of the claims CDC feed: staging sync, new claims and live totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, StructType

from claimlake.functions.calendar import utc_now
from claimlake.functions.numbers import claim_payment
from claimlake.history.log import INSERT, change_sign, is_action
from claimlake.operators.joins import lookup_join
from claimlake.plans.dimensions import get_latest_records
from claimlake.plans.star import Star
from claimlake.schemas import BIGINT, CLAIM_CHANGES, RAW_CLAIMS, TEXT, column
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import Feed
from claimlake.streaming.claim_merge import STAGING_DEFINITION, merge_changes
from claimlake.streaming.runner import (
    is_new_batch,
    require_checkpoint,
    start_merge_stream,
)

NEW_CLAIMS_TABLE = "new_claims"
NEW_CLAIMS_DEFINITION = Definition(
    StructType([CLAIM_CHANGES["change_id"], CLAIM_CHANGES["row_id"], *RAW_CLAIMS]),
    "Every raw claim row as it was first inserted",
    part_by="data_year",
)

LIVE_TOTALS_TABLE = "live_payment_totals"
LIVE_TOTALS_DEFINITION = Definition(
    StructType(
        [
            column("data_year", IntegerType(), "Release year"),
            column("state_abbr", TEXT, "Current state of the providers"),
            column(
                "claim_rows",
                BIGINT,
                "Claim rows; below one while a delete precedes its row",
            ),
            column("total_services", DecimalType(38, 2), "Services billed"),
            column("total_payment", DecimalType(38, 4), "Dollars paid"),
        ]
    ),
    "Totals per year and state, current to the last change",
)
_GROUP = LIVE_TOTALS_DEFINITION.schema.names[:2]
_SUMS = LIVE_TOTALS_DEFINITION.schema.names[2:]
_BASIS = "raw_versions"
_LEDGER_VERSION = "ledger_version"

LEDGER_DEFINITION = Definition(
    StructType(
        [
            RAW_CLAIMS["rndrng_npi"],
            RAW_CLAIMS["data_year"],
            *LIVE_TOTALS_DEFINITION.schema[2:],
        ]
    ),
    "What each batch of changes added for each provider",
)


def sync_claims(
    changes: Feed, table: StoredTable, hourly: bool = False
) -> StreamingQuery:
    """Start a stream that merges inserts, updates and deletes into a staging table."""
    table.create(STAGING_DEFINITION)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_changes(table, batch_df, changes.read(), utc_now(), batch_id=batch_id)

    return start_merge_stream(changes.stream(), table, merge_batch, hourly)


def append_new_claims(
    changes: Feed, table: StoredTable, hourly: bool = False
) -> StreamingQuery:
    """Append each newly inserted claim row exactly once, ignoring updates and deletes."""
    table.create(NEW_CLAIMS_DEFINITION)
    inserts_df = changes.stream().filter(is_action(INSERT) & ~col("is_update"))
    return start_merge_stream(inserts_df, table, table.append, hourly)


def track_payment_totals(
    changes: Feed, table: StoredTable, star: Star, hourly: bool = False
) -> StreamingQuery:
    """Initialize totals per year and state from the raw claims, then apply signed deltas.

    The totals record the raw table versions they were computed from. If a load changes those
    versions, the totals are recomputed from the raw tables and a ledger of per-provider deltas.
    """
    table.create(LIVE_TOTALS_DEFINITION)
    ledger = StoredTable(table.spark, f"{table.path}/ledger/{table.latest().epoch}")
    ledger.create(LEDGER_DEFINITION)

    def update_totals(deltas_df: DataFrame | None, **marks) -> None:
        raw_versions = [
            star.tables.version(name) for name in ("raw_claims", "raw_providers")
        ]
        claims_df = star.tables.read("raw_claims")
        providers_df = star.model("stg_providers")
        previous_marks = table.snapshot().marks
        if previous_marks.get(_BASIS) != raw_versions:
            base_totals_df = _aggregate_by_provider(claims_df, lit(1))
            totals_df = _join_provider_state(
                base_totals_df.unionByName(ledger.read()), providers_df
            )
        elif (
            deltas_df is not None
            and previous_marks[_LEDGER_VERSION] < ledger.latest().number
        ):
            totals_df = table.read().unionByName(
                _join_provider_state(deltas_df, providers_df)
            )
        else:
            return
        marks |= {_BASIS: raw_versions, _LEDGER_VERSION: ledger.latest().number}
        table.replace(_aggregate_totals(totals_df), **{**previous_marks, **marks})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = _aggregate_by_provider(batch_df, change_sign())
        if is_new_batch(ledger, batch_id) and not changes.is_applied:
            ledger.append(deltas_df, batch_id=batch_id)
        update_totals(deltas_df, batch_id=batch_id)

    require_checkpoint(table)
    update_totals(None)
    return start_merge_stream(changes.stream(), table, process_batch, hourly)


def read_current_totals(table: StoredTable) -> DataFrame:
    """Return the live totals for groups with at least one claim."""
    return table.read().filter("claim_rows > 0")


def _aggregate_by_provider(claims_df: DataFrame, sign: Column) -> DataFrame:
    measures = sign, sign * col("tot_srvcs"), sign * claim_payment()
    agg_exprs = (
        zeroifnull(F.sum(measure)).alias(name) for name, measure in zip(_SUMS, measures)
    )
    return claims_df.groupBy("rndrng_npi", "data_year").agg(*agg_exprs)


def _join_provider_state(
    totals_df: DataFrame, stg_providers_df: DataFrame
) -> DataFrame:
    latest_providers_df = get_latest_records(stg_providers_df, "provider_npi")
    states_df = latest_providers_df.selectExpr(
        "provider_npi AS rndrng_npi", "state_abbr"
    )
    return lookup_join(totals_df, states_df, ["rndrng_npi"]).drop("rndrng_npi")


def _aggregate_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(*_GROUP).agg(*(F.sum(name).alias(name) for name in _SUMS))
