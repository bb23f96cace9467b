"""Overview page: KPI cards, yearly trend and payment rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    grouping_id,
    lit,
    row_number,
    when,
)

from claimlake.dashboard.measures import (
    AVG_COST,
    BENEFICIARIES,
    CODE,
    NPI,
    PAYMENT,
    PROVIDERS,
    SERVICES,
    payment_sort_order,
    sum_columns,
    aggregate_totals,
    join_provider_attributes,
)
from claimlake.functions.numbers import growth_rate, safe_divide
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint
from claimlake.operators.ranking import rank_descending, top_n
from claimlake.plans.star import Star

PROVIDER_SLICERS = ["specialty", "census_region", "entity_type"]


def compute_kpi_cards(facts: DataFrame, year: int) -> DataFrame:
    """Return one KPI row for `year`. Yearly facts are dated January 1, so YTD is the full year."""
    is_selected_year = col("data_year") == year
    payment = F.sum(when(is_selected_year, col(PAYMENT)))
    prior_payment = F.sum(when(~is_selected_year, col(PAYMENT)))
    services = F.sum(when(is_selected_year, col(SERVICES)))
    two_year_facts = facts.filter(col("data_year").isin(year - 1, year))
    return aggregate_totals(two_year_facts, NPI, "data_year").select(
        lit(year).alias("data_year"),
        payment.alias("ytd_payment"),
        prior_payment.alias("prior_year_payment"),
        growth_rate(payment, prior_payment).alias("yoy_growth"),
        count(when(is_selected_year, col(NPI))).alias(PROVIDERS),
        services.alias(SERVICES),
        safe_divide(payment, services).alias(AVG_COST),
    )


def compute_yearly_trend(star: Star) -> DataFrame:
    """Compute totals for years in `dim_date`. A semi join avoids fan-out from its daily grain."""
    yearly_totals = aggregate_totals(star.facts, "data_year").withColumnRenamed(
        "data_year", "year"
    )
    matched_totals = yearly_totals.join(star.model("dim_date"), "year", "left_semi")
    return matched_totals.select("year", PAYMENT, SERVICES, BENEFICIARIES)


def build_slicer_cube(star: Star) -> DataFrame:
    """Build a cube of totals over the year and provider slicers.

    `all_mask` is the grouping ID: a bit is set for each rolled-up slicer, with year as the highest.
    Each provider has one value per attribute, so provider counts are additive across attributes,
    and across years if providers are counted only in their first year. The cube can therefore run
    on a few thousand pre-aggregated rows.
    """
    slicer_cols = ["data_year", *PROVIDER_SLICERS]
    is_first_year = row_number().over(Window.partitionBy(NPI).orderBy("data_year")) == 1
    is_all_years = grouping("data_year") == 1
    provider_count = when(is_all_years, F.sum("newcomers")).otherwise(F.sum("billers"))
    return (
        aggregate_totals(star.facts, NPI, "data_year")
        .withColumn("newcomer", when(is_first_year, col(NPI)))
        .join(star.providers.select(NPI, *PROVIDER_SLICERS), NPI, "left")
        .groupBy(*slicer_cols)
        .agg(
            *sum_columns(PAYMENT, SERVICES),
            count(NPI).alias("billers"),
            count("newcomer").alias("newcomers"),
        )
        .cube(*slicer_cols)
        .agg(
            grouping_id().alias("mask"),
            *sum_columns(PAYMENT, SERVICES),
            provider_count.alias(PROVIDERS),
        )
        .selectExpr("int(mask) AS all_mask", *slicer_cols, PAYMENT, SERVICES, PROVIDERS)
    )


def get_top_procedures_by_payment(star: Star, limit: int) -> DataFrame:
    """Return the top procedures by payment, combining codes that share a description."""
    description_totals = (
        aggregate_totals(star.facts, CODE)
        .join(star.procedures, CODE, "left")
        .groupBy("hcpcs_description")
        .agg(
            F.min("hcpcs_category").alias("hcpcs_category"),
            *sum_columns(PAYMENT, SERVICES, BENEFICIARIES),
        )
    )
    return top_n(
        description_totals,
        payment_sort_order("hcpcs_description"),
        limit,
        "payment_rank",
    )


def rank_combinations_by_payment(star: Star) -> DataFrame:
    """Rank specialty, procedure and region combinations by payment.

    Only facts that match every dimension are included. Codes with the same category and description
    are grouped under their minimum code, and the long text columns are joined last to avoid
    shuffling them.
    """
    label_cols = ["hcpcs_category", "hcpcs_description"]
    provider_cols = ["specialty", "census_region"]
    canonical_code = F.min(CODE).over(Window.partitionBy(*label_cols))
    code_lookup = materialize_for_join(
        star.procedures.select(CODE, *label_cols, canonical_code.alias("kind"))
    )
    provider_totals = aggregate_totals(
        lookup_join(star.facts, code_lookup, [CODE], "inner"), NPI, "kind"
    )
    combination_totals = (
        join_provider_attributes(provider_totals, star, *provider_cols)
        .dropna(subset="census_region")
        .groupBy(col("kind").alias(CODE), *provider_cols)
        .agg(*sum_columns(PAYMENT, SERVICES), count("*").alias(PROVIDERS))
    )
    ranked = rank_descending(checkpoint(combination_totals), PAYMENT, "payment_rank")
    return lookup_join(ranked, code_lookup, [CODE]).select(
        "specialty",
        *label_cols,
        "census_region",
        PAYMENT,
        SERVICES,
        PROVIDERS,
        "payment_rank",
    )
