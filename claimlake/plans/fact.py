"""Payment fact table: one row per provider, procedure and year, across all places of service."""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    map_from_entries,
    max_by,
    md5,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from claimlake.functions.numbers import rounded_quotient
from claimlake.operators.joins import lookup_join
from claimlake.operators.shaping import create_literal_df
from claimlake.plans.dimensions import get_latest_records

GRAIN = ["provider_npi", "hcpcs_code", "data_year"]

# Wide enough for the product of two raw measures, with ten digits to spare for summing facts.
CURRENCY_TYPE = "decimal(28,2)"

# Per-service amounts that are averaged in the fact table, weighted by service count.
AVERAGE_COLUMNS = ["avg_submitted_charge", "avg_medicare_payment"]

# Maps each total in the fact table to the per-service average it is estimated from.
TOTAL_TO_AVERAGE_COLUMN = {
    "total_submitted_charges": "avg_submitted_charge",
    "total_medicare_allowed": "avg_medicare_allowed_amount",
    "total_medicare_payment": "avg_medicare_payment",
    "total_medicare_standardized": "avg_medicare_standardized_amount",
}

AMOUNT_COLUMNS = [*AVERAGE_COLUMNS, *TOTAL_TO_AVERAGE_COLUMN]

# Roughly the number of claims a task can aggregate and sort in a few hundred megabytes.
ROWS_PER_TASK = 400_000


def claim_key() -> Column:
    """Build the surrogate key: the MD5 of `NPI|code|year`, with `_null_` in place of nulls."""
    parts = (coalesce(col(name).cast("string"), lit("_null_")) for name in GRAIN)
    return md5(concat_ws("|", *parts)).alias("claim_key")


def roll_up_claims(staged_claims: DataFrame) -> DataFrame:
    """Aggregate claims to the fact grain, with one shuffle of partial aggregates and no join.

    The beneficiary count is the maximum across places of service, since one person can be seen in
    both. Rows with a suppressed amount still count toward the denominator of the average.
    """
    return staged_claims.groupBy(*GRAIN).agg(*_measure_aggregates())


def build_payment_fact(
    staged_claims: DataFrame, staged_providers: DataFrame, by_provider: bool = False
) -> DataFrame:
    """Build the payment fact table with each provider's current state.

    The state is joined after aggregation has reduced the row count. A full fact row is wider than
    a claim row, so set `by_provider` when all columns are needed: it counts the claims first and
    then shuffles them once, instead of shuffling the facts twice.
    """
    facts_df = roll_up_claims(staged_claims)
    states_df = get_latest_records(staged_providers, "provider_npi").select(
        "provider_npi", "state_abbr"
    )
    columns = facts_df.columns
    columns.insert(columns.index("data_year"), "state_abbr")
    if by_provider:
        facts_df = _roll_up_by_provider(
            staged_claims, states_df, staged_providers.count()
        )
    else:
        facts_df = lookup_join(facts_df, states_df, ["provider_npi"])
    return facts_df.select(claim_key(), *columns)


def with_provider_states(
    staged_claims: DataFrame, staged_providers: DataFrame
) -> DataFrame:
    """Add the provider's `latest_state` and `state_in_year` to each claim row.

    Each provider's states are collected into a small map keyed by year, so only one join is needed.
    """
    yearly_df = get_latest_records(staged_providers, "provider_npi", "data_year")
    states_df = yearly_df.groupBy("provider_npi").agg(
        max_by("state_abbr", "data_year").alias("latest_state"),
        map_from_entries(collect_list(struct("data_year", "state_abbr"))).alias(
            "_by_year"
        ),
    )
    return (
        lookup_join(staged_claims, states_df, ["provider_npi"])
        .withColumn("state_in_year", try_element_at("_by_year", "data_year"))
        .drop("_by_year")
    )


def _roll_up_by_provider(
    claims_df: DataFrame, states_df: DataFrame, provider_row_count: int
) -> DataFrame:
    """Co-partition claims and states by provider, then aggregate and join in the same task.

    Hot keys (providers with more than `ROWS_PER_TASK` claims) are aggregated without
    repartitioning by provider, to avoid skew. There are always fewer hot keys than partitions.
    """
    join_key = "provider_npi"
    is_hot_key = col("count") > ROWS_PER_TASK
    claim_row_count, hot_keys = (
        claims_df.groupBy(join_key)
        .count()
        .agg(
            zeroifnull(F.sum("count")), collect_list(when(is_hot_key, struct(join_key)))
        )
        .first()
    )
    spark = claims_df.sparkSession
    min_partitions = math.ceil((claim_row_count + provider_row_count) / ROWS_PER_TASK)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)

    def aggregate_and_join(df: DataFrame) -> DataFrame:
        facts_df = roll_up_claims(df.repartition(num_partitions, join_key))
        return facts_df.join(
            states_df.repartition(num_partitions, join_key).hint("merge"),
            join_key,
            "left",
        )

    if not hot_keys:
        return aggregate_and_join(claims_df)
    hot_keys_df = broadcast(
        create_literal_df(spark, hot_keys, claims_df.select(join_key).schema)
    )
    skewed_df, non_skewed_df = (
        lookup_join(claims_df, hot_keys_df, [join_key], how, match_nulls=True)
        for how in ("left_semi", "left_anti")
    )
    return aggregate_and_join(non_skewed_df).unionByName(
        lookup_join(roll_up_claims(skewed_df), states_df, [join_key])
    )


@cache
def _measure_aggregates() -> tuple[Column, ...]:
    """Build the fact table's aggregate expressions, cached since nearly every report uses them."""
    total_services = F.sum("total_services")

    def weighted_sum(avg_col: str) -> Column:
        return F.sum(col(avg_col) * col("total_services"))

    averages = {
        name: rounded_quotient(weighted_sum(name), total_services, 2)
        for name in AVERAGE_COLUMNS
    }
    totals = {
        name: weighted_sum(avg_col) for name, avg_col in TOTAL_TO_AVERAGE_COLUMN.items()
    }
    return (
        total_services.alias("total_services"),
        F.max("beneficiary_count").alias("beneficiary_count"),
        F.sum("beneficiary_day_services").alias("total_beneficiary_day_services"),
        *(
            amount.cast(CURRENCY_TYPE).alias(name)
            for name, amount in (averages | totals).items()
        ),
    )
