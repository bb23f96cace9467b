"""Provider page: payment shares, rankings, search, detail cards and specialties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    contains,
    desc,
    lit,
    lower,
    when,
)

from claimlake.dashboard.attributes import Slicers, is_provider_attribute, apply_slicers
from claimlake.dashboard.measures import (
    AVG_COST,
    CODE,
    NPI,
    PAYMENT,
    PROVIDERS,
    SERVICES,
    payment_sort_order,
    compute_measures,
    aggregate_by_provider,
    per_service,
    aggregate_provider_totals,
    share_of_total,
    sum_columns,
    join_provider_totals,
)
from claimlake.errors import ClaimlakeError
from claimlake.functions.numbers import safe_divide
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint
from claimlake.operators.ranking import number_rows_single_partition, top_n
from claimlake.operators.shaping import union_all
from claimlake.plans.fact import GRAIN
from claimlake.plans.star import FACT, Star

OTHER_SPECIALTIES = "Other"


def compute_peer_shares(star: Star) -> DataFrame:
    """Compute each fact row's share of the total payment for its procedure, state and year.

    Peer totals are aggregated and joined back because a window would sort all fact rows for the
    most common procedure in a single task.
    """
    peer_keys = [CODE, "state_abbr", "data_year"]
    facts = star.reusable(star.model(FACT).select(*GRAIN, "state_abbr", PAYMENT))
    peer_totals = materialize_for_join(
        facts.groupBy(*peer_keys).agg(F.sum(PAYMENT).alias("all_providers_payment"))
    )
    share = safe_divide(col(PAYMENT), col("all_providers_payment"))
    return lookup_join(facts, peer_totals, peer_keys, match_nulls=True).withColumn(
        "provider_share", share
    )


def compute_shares_in_context(
    star: Star, context: Sequence[str], slicers: Slicers
) -> DataFrame:
    """Compute each selected provider's payment share among all and among selected providers.

    Shares are computed per `context` group: zero or more procedure, geography or calendar
    attributes. Provider slicers define the selection; all other slicers also filter the
    all-provider denominator.
    """
    if invalid_cols := [name for name in context if is_provider_attribute(name)]:
        raise ClaimlakeError(
            f"{', '.join(invalid_cols)} is no procedure, geography or calendar attribute"
        )
    provider_slicers = {
        name: values for name, values in slicers.items() if is_provider_attribute(name)
    }
    fact_slicers = {
        name: values for name, values in slicers.items() if name not in provider_slicers
    }
    group_cols = list(dict.fromkeys([NPI, *context, *provider_slicers]))
    all_providers = checkpoint(
        aggregate_by_provider(star, group_cols, fact_slicers).select(
            *group_cols, PAYMENT
        )
    )
    shares = selected_providers = apply_slicers(all_providers, provider_slicers).select(
        NPI, *context, PAYMENT
    )
    denominator_dfs = {
        "all_providers_payment": all_providers,
        "selected_providers_payment": selected_providers,
    }
    for name, df in denominator_dfs.items():
        totals = df.groupBy(*context).agg(F.sum(PAYMENT).alias(name))
        if context:
            shares = lookup_join(
                shares, materialize_for_join(totals), context, match_nulls=True
            )
        else:
            shares = shares.withColumn(name, totals.scalar())
    overall_share, selected_share = (
        safe_divide(col(PAYMENT), col(name)) for name in denominator_dfs
    )
    return shares.withColumns(
        {"provider_share": overall_share, "selected_share": selected_share}
    )


def get_top_and_bottom_providers(star: Star, limit: int) -> DataFrame:
    """Return the `top` and `bottom` providers by payment, excluding those with no payment data."""
    columns = [NPI, "provider_name", "specialty", PAYMENT, SERVICES, AVG_COST]
    provider_totals = checkpoint(
        aggregate_provider_totals(star, "provider_name", "specialty")
        .dropna(subset=PAYMENT)
        .select(*columns)
    )
    tie_breakers = [asc_nulls_last("provider_name"), asc(NPI)]
    rankings = union_all(
        top_n(
            provider_totals, [sort_key, *tie_breakers], limit, "list_rank"
        ).withColumn("list_name", lit(name))
        for name, sort_key in {"top": desc(PAYMENT), "bottom": asc(PAYMENT)}.items()
    )
    share = share_of_total(provider_totals).alias("provider_share")
    return rankings.select("list_name", "list_rank", *columns, share)


def search_by_name(star: Star, text: str) -> DataFrame:
    """Return providers whose name contains `text` (case-insensitive), with their totals if any."""
    matches = star.providers.filter(contains(lower("provider_name"), lower(lit(text))))
    provider_cols = [NPI, "provider_name", "specialty"]
    return join_provider_totals(matches.select(*provider_cols), star, "left").select(
        *provider_cols, PAYMENT, SERVICES
    )


def get_provider_details(star: Star, npi: str) -> DataFrame:
    """Return a provider's current details, or an empty DataFrame if the NPI is not found."""
    return star.providers.filter(col(NPI) == npi).select(
        NPI,
        "provider_name",
        "credentials",
        "specialty",
        "entity_type",
        "urban_rural_classification",
        "medicare_participating_ind",
        "city",
        "zip5",
    )


def rank_specialties(star: Star) -> DataFrame:
    """Rank specialties by payment, with volume, cost and provider count, and flag the top ten."""
    ranked = number_rows_single_partition(
        compute_measures(star, ["specialty"]),
        payment_sort_order("specialty"),
        "payment_rank",
    )
    return ranked.select(
        "specialty", SERVICES, PAYMENT, AVG_COST, PROVIDERS, "payment_rank"
    ).withColumn("is_top_ten", col("payment_rank") <= 10)


def aggregate_top_specialties(star: Star, limit: int) -> DataFrame:
    """Aggregate the top specialties by payment, grouping the rest and nulls under `Other`."""
    specialty = col("specialty")
    sort_order = [specialty.isNull(), *payment_sort_order("specialty")]
    specialty_group = coalesce(
        when(col("rank") <= limit, specialty), lit(OTHER_SPECIALTIES)
    )
    return (
        number_rows_single_partition(
            compute_measures(star, ["specialty"]), sort_order, "rank"
        )
        .groupBy(specialty_group.alias("specialty_group"))
        .agg(*sum_columns(PAYMENT, SERVICES, PROVIDERS))
        .withColumn(AVG_COST, per_service())
    )
