"""Geography page queries. Facts from every year are attributed to the provider's current state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from claimlake.dashboard.measures import (
    AVG_COST,
    NPI,
    PAYMENT,
    PROVIDERS,
    SERVICES,
    STANDARDIZED,
    payment_sort_order,
    compute_measures,
    per_service,
    sum_columns,
    join_provider_totals,
)
from claimlake.functions.geography import CENSUS, has_state
from claimlake.functions.numbers import safe_divide
from claimlake.operators.ranking import number_rows_single_partition
from claimlake.plans.star import Star

STATE = "state_abbr"


def aggregate_by_state(star: Star) -> DataFrame:
    """Return provider count, payment, average cost, payment share and rank per state.

    Facts without a state are grouped into a single row with a null state.
    """
    state_key = when(has_state(col(STATE)), col(STATE)).alias(STATE)
    label_columns = ["state_name", "census_region", "urban_rural_classification"]
    payment_share = safe_divide(col(PAYMENT), F.sum(PAYMENT).over(Window.partitionBy()))
    state_totals_df = (
        compute_measures(star, [STATE])
        .groupBy(state_key)
        .agg(*sum_columns(PROVIDERS, PAYMENT, SERVICES))
        .join(star.model("dim_geography"), STATE, "left")
        .withColumns({AVG_COST: per_service(), "payment_share": payment_share})
    )
    return number_rows_single_partition(
        state_totals_df, payment_sort_order(STATE), "payment_rank"
    ).select(
        STATE,
        *label_columns,
        PROVIDERS,
        PAYMENT,
        AVG_COST,
        "payment_share",
        "payment_rank"
    )


def compare_state_costs(star: Star) -> DataFrame:
    """Compare actual and standardized payments per state and year, excluding territories."""
    group_columns = [STATE, "data_year", "census_region"]
    standardized_cost = per_service(STANDARDIZED).alias("avg_standardized_cost")
    return compute_measures(star, group_columns, {"census_region": CENSUS}).select(
        *group_columns, PAYMENT, STANDARDIZED, AVG_COST, standardized_cost
    )


def get_providers_in_state(star: Star, state: str) -> DataFrame:
    """Return the billing providers in a state with their totals across all years."""
    label_columns = [NPI, "provider_name", "specialty", "city"]
    providers_df = star.providers.filter(col(STATE) == state).select(*label_columns)
    return join_provider_totals(providers_df, star, "inner").select(
        *label_columns, SERVICES, PAYMENT, AVG_COST
    )
