"""Base measures, filtered by slicers and grouped by any star schema attributes.

Facts are always pre-aggregated by provider before joining the provider dimension. This minimizes
the input to the only large join and turns the distinct provider count into a plain count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from claimlake.dashboard.attributes import Attributes, Slicers, apply_slicers
from claimlake.functions.numbers import safe_divide
from claimlake.operators.joins import lookup_join
from claimlake.operators.lineage import checkpoint
from claimlake.plans.star import Star

NPI = "provider_npi"
CODE = "hcpcs_code"

PAYMENT = "total_medicare_payment"
STANDARDIZED = "total_medicare_standardized"
SERVICES = "total_services"
BENEFICIARIES = "beneficiary_count"
FACT_ROWS = "fact_rows"
PROVIDERS = "total_providers"
AVG_COST = "avg_cost_per_claim"

BASE_MEASURES = [PAYMENT, SERVICES, BENEFICIARIES, PROVIDERS, AVG_COST]

# The summed beneficiary count is only an upper bound, as one person can see several providers.
ADDITIVE_MEASURES = [PAYMENT, STANDARDIZED, SERVICES, BENEFICIARIES]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def per_service(amount_col: str = PAYMENT) -> Column:
    """Divide an aggregated amount by total services."""
    return safe_divide(col(amount_col), col(SERVICES))


def share_of_total(df: DataFrame) -> Column:
    """Return each row's payment as a fraction of the total payment in `df`."""
    return safe_divide(col(PAYMENT), df.select(F.sum(PAYMENT)).scalar())


def payment_sort_order(*tie_breakers: str) -> list[Column]:
    """Return sort keys: payment descending, then `tie_breakers` ascending, all with nulls last."""
    return [desc_nulls_last(PAYMENT), *map(asc_nulls_last, tie_breakers)]


def aggregate_totals(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the additive measures, fact row count and cost per service for each group."""
    totals = facts.groupBy(*group_cols).agg(
        *sum_columns(*ADDITIVE_MEASURES), count("*").alias(FACT_ROWS)
    )
    return totals.withColumn(AVG_COST, per_service())


def join_provider_attributes(df: DataFrame, star: Star, *attributes: str) -> DataFrame:
    """Left join provider attributes on NPI; they are null for unmatched providers."""
    return lookup_join(df, star.providers.select(NPI, *attributes), [NPI])


def aggregate_provider_totals(star: Star, *attributes: str) -> DataFrame:
    """Aggregate facts by provider and join the given provider attributes."""
    return aggregate_totals(star.facts, NPI).join(
        star.providers.select(NPI, *attributes), NPI, "left"
    )


def join_provider_totals(providers: DataFrame, star: Star, how: str) -> DataFrame:
    """Join the given providers to their totals, pruning other providers' facts before aggregating."""
    providers = checkpoint(providers)
    return providers.join(
        aggregate_totals(star.facts_around(providers.select(NPI)), NPI), NPI, how
    )


def compute_measures(
    star: Star, group_cols: Sequence[str] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Compute all base measures by `group_cols` over the facts that match every slicer.

    `group_cols` and `slicers` accept fact keys and attributes of any of the four dimensions. Each
    slicer lists its allowed values; nulls never match.
    """
    return (
        aggregate_by_provider(star, group_cols, slicers or {})
        .groupBy(*group_cols)
        .agg(*sum_columns(*ADDITIVE_MEASURES, FACT_ROWS), count(NPI).alias(PROVIDERS))
        .withColumn(AVG_COST, per_service())
    )


def aggregate_by_provider(
    star: Star, group_cols: Sequence[str], slicers: Slicers
) -> DataFrame:
    """Aggregate totals by provider and `group_cols` over the claims that match the slicers."""
    attributes = Attributes(star, [*group_cols, *slicers])
    facts = star.facts_around(*attributes.selections(slicers))
    non_provider_cols = [
        name
        for name in group_cols
        if name != NPI and name not in attributes.of_provider
    ]
    totals = aggregate_totals(
        attributes.by_procedure_and_year(facts, slicers), NPI, *non_provider_cols
    )
    if attributes.of_provider and not non_provider_cols:
        # With one row per provider there is no key skew, and the join can reuse the shuffle.
        totals = totals.join(
            attributes.providers.select(NPI, *attributes.of_provider), NPI, "left"
        )
    else:
        totals = attributes.by_provider(totals)
    return apply_slicers(totals, slicers)
