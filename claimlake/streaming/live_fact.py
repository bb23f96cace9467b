"""Keeping the stored payment fact current from what the warehouse's own loads have logged.

The logs only say where to look. The facts concerned are worked out anew from the raw tables, which
a load changes before it logs, so order, batch bounds and replays cannot show in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from claimlake.ingest.reload import get_claim_log, get_provider_log
from claimlake.jobs.fact_updates import RAW_GRAIN, replace_facts
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.key_sets import KeySet
from claimlake.operators.lineage import checkpoint
from claimlake.plans.dimensions import get_latest_records
from claimlake.plans.fact import GRAIN
from claimlake.plans.star import FACT, Star
from claimlake.sources.warehouse import MARTS, RAW, Warehouse
from claimlake.streaming.runner import start_merge_stream

NPI_COLUMN = "provider_npi"


def start_fact_refresh_stream(
    warehouse: Warehouse, hourly: bool = False
) -> StreamingQuery:
    """Refresh an existing fact table with each reload's claim changes and provider relocations."""
    fact_table = warehouse.table(MARTS, FACT)
    star = Star(warehouse)
    claim_keys_df = (
        get_claim_log(warehouse)
        .stream()
        .select(*RAW_GRAIN, lit(True).alias("is_claim"))
    )
    changes_df = claim_keys_df.unionByName(
        get_provider_log(warehouse).stream(), allowMissingColumns=True
    )

    def read_matching_claims(keys: KeySet, years: list[int]) -> DataFrame:
        raw_claims_df = warehouse.table(RAW, "raw_claims").read(parts=years)
        return checkpoint(keys.matching(raw_claims_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        moved_npis_df = (
            batch_df.filter("is_claim IS NULL")
            .select(col("rndrng_npi").alias(NPI_COLUMN))
            .distinct()
        )
        keys_df = (
            batch_df.filter("is_claim")
            .select(*RAW_GRAIN)
            .union(_find_stale_state_keys(star, moved_npis_df))
        )
        replace_facts(
            fact_table, keys_df, read_matching_claims, star, batch_id=batch_id
        )

    return start_merge_stream(changes_df, fact_table, process_batch, hourly)


def _find_stale_state_keys(star: Star, moved_npis_df: DataFrame) -> DataFrame:
    """Return the keys of these providers' fact rows with a stale `state_abbr`, across all years."""
    moved_npis_df = materialize_for_join(moved_npis_df)
    facts_df, providers_df = (
        lookup_join(star.model(name), moved_npis_df, [NPI_COLUMN], "left_semi")
        for name in (FACT, "stg_providers")
    )
    states_df = get_latest_records(providers_df, NPI_COLUMN).selectExpr(
        NPI_COLUMN, "state_abbr AS latest_state"
    )
    return (
        lookup_join(facts_df, states_df, [NPI_COLUMN])
        .filter("NOT state_abbr <=> latest_state")
        .select(*GRAIN)
    )
