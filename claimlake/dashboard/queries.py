"""Named queries for the dashboard visuals, reading the tables at a given path.

Queries that take a `view` support slicer filters and row-level security.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlake.dashboard import (
    estimates,
    geography,
    overview,
    providers,
    scatter,
    security,
    trends,
)
from claimlake.dashboard.attributes import Slicers
from claimlake.dashboard.extract import EXTRACT_TABLE, refresh_extract
from claimlake.dashboard.measures import BASE_MEASURES, PAYMENT, compute_measures
from claimlake.dashboard.views import UNFILTERED_VIEW, View
from claimlake.defaults import RELEASE_YEAR
from claimlake.operators.shaping import cast_to_report_types
from claimlake.plans.fact import GRAIN
from claimlake.plans.payer import get_current_claims
from claimlake.plans.star import Star
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import read_table

DEFAULT_USER = "analyst001@claims.example"
DEFAULT_GROUPING = ("data_year", "specialty", "census_region")
DEFAULT_SLICERS = {
    "data_year": (2021, 2022),
    "specialty": ("Cardiology", "Internal Medicine", "Family Practice"),
    "census_region": ("Northeast", "South"),
    "entity_type": ("Individual",),
    "urban_rural_classification": ("Metropolitan", "Micropolitan"),
}
STAR_GROUPING = (
    "fiscal_year",
    "census_division",
    "state_name",
    "state_urban_rural",
    "provider_urban_rural",
    "hcpcs_category",
)
STAR_SLICERS = {
    "fiscal_year": (2020, 2021, 2022),
    "census_division": ("Middle Atlantic", "South Atlantic", "Mountain", "Pacific"),
    "hcpcs_level": ("Level I (CPT)",),
    "entity_type": ("Individual",),
}
SHARE_CONTEXT = ("census_region", "hcpcs_category")
SHARE_SLICERS = {"data_year": (RELEASE_YEAR,), "specialty": ("Cardiology",)}


def dashboard_extract(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    """Return facts with their date key and dimension attributes, as stored by the daily refresh."""
    extract = StoredTable.scratch(spark, EXTRACT_TABLE)
    refresh_extract(Star.at(spark, path), extract, year)
    return extract.read()


def executive_kpis(
    spark: SparkSession,
    path: str,
    year: int = RELEASE_YEAR,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Return a year's payment, YoY growth, billing provider count and cost per service."""
    return cast_to_report_types(
        overview.compute_kpi_cards(view.at(spark, path).facts, year)
    )


def annual_trend(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return payment, service and beneficiary totals per year in the date dimension."""
    return cast_to_report_types(overview.compute_yearly_trend(view.at(spark, path)))


def sliced_measures(
    spark: SparkSession,
    path: str,
    by: Sequence[str] = DEFAULT_GROUPING,
    slicers: Slicers = DEFAULT_SLICERS,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Return the five base measures, filtered by the slicers and grouped by the `by` attributes."""
    measures = compute_measures(view.at(spark, path), by, slicers)
    return cast_to_report_types(measures.select(*by, *BASE_MEASURES))


def star_sliced_measures(
    spark: SparkSession,
    path: str,
    by: Sequence[str] = STAR_GROUPING,
    slicers: Slicers = STAR_SLICERS,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Return the five base measures across all four dimensions, including geography and date."""
    return sliced_measures(spark, path, by, slicers, view)


def slicer_totals(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return totals for every combination of the overview page's four slicers."""
    return cast_to_report_types(overview.build_slicer_cube(view.at(spark, path)))


def top_procedures(
    spark: SparkSession, path: str, limit: int = 10, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return the top procedure descriptions by payment."""
    return cast_to_report_types(
        overview.get_top_procedures_by_payment(view.at(spark, path), limit)
    )


def top_reimbursement_combos(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Rank all combinations of specialty, procedure and region by payment."""
    return cast_to_report_types(
        overview.rank_combinations_by_payment(view.at(spark, path))
    )


def state_summary(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return provider count, payment, cost per service and payment share by state."""
    return cast_to_report_types(geography.aggregate_by_state(view.at(spark, path)))


def state_cost_comparison(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Compare actual and standardized payment by state and year, excluding territories."""
    return cast_to_report_types(geography.compare_state_costs(view.at(spark, path)))


def state_drillthrough(
    spark: SparkSession, path: str, state: str = "CA", view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return the providers in a state with their totals."""
    return cast_to_report_types(
        geography.get_providers_in_state(view.at(spark, path), state)
    )


def provider_share(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return each provider's payment share by procedure, state and year."""
    return cast_to_report_types(providers.compute_peer_shares(view.at(spark, path)))


def provider_share_in_context(
    spark: SparkSession,
    path: str,
    context: Sequence[str] = SHARE_CONTEXT,
    slicers: Slicers = SHARE_SLICERS,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Return selected providers' shares of the overall and selected payment per `context` group."""
    return cast_to_report_types(
        providers.compute_shares_in_context(view.at(spark, path), context, slicers)
    )


def top_bottom_providers(
    spark: SparkSession, path: str, limit: int = 10, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return the top and bottom providers by payment."""
    return cast_to_report_types(
        providers.get_top_and_bottom_providers(view.at(spark, path), limit)
    )


def provider_name_search(
    spark: SparkSession, path: str, text: str = "dor", view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return providers whose display name contains `text`, with their totals."""
    return cast_to_report_types(providers.search_by_name(view.at(spark, path), text))


def provider_detail_card(
    spark: SparkSession,
    path: str,
    npi: str = "9000000001",
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Return a provider's current details."""
    return providers.get_provider_details(view.at(spark, path), npi)


def specialty_scatter(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return volume, cost, provider count and payment by specialty, flagging the ten highest paid."""
    return cast_to_report_types(providers.rank_specialties(view.at(spark, path)))


def specialties_with_other(
    spark: SparkSession, path: str, limit: int = 8, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return measures for the top specialties by payment, grouping the rest under `Other`."""
    return cast_to_report_types(
        providers.aggregate_top_specialties(view.at(spark, path), limit)
    )


def fact_medians(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return exact medians of services and cost per service, by year and overall."""
    return cast_to_report_types(
        scatter.compute_exact_medians(view.at(spark, path).facts)
    )


def services_cost_quadrants(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return each provider-procedure pair with its volume vs. cost quadrant."""
    return cast_to_report_types(scatter.assign_quadrants(view.at(spark, path)))


def top_scatter_points(
    spark: SparkSession, path: str, limit: int = 10_000, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return the top provider-procedure pairs by payment, capped at `limit` for plotting."""
    return cast_to_report_types(
        scatter.get_top_points_by_payment(view.at(spark, path), limit)
    )


def provider_cost_outliers(
    spark: SparkSession,
    path: str,
    min_peers: int = 10,
    factor: float = 2.0,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Return providers paid over `factor` times the per-service median for a procedure and year."""
    return cast_to_report_types(
        scatter.find_cost_outliers(view.at(spark, path), min_peers, factor)
    )


def provider_yearly_growth(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return each provider's yearly payment and year-over-year growth."""
    return cast_to_report_types(
        trends.compute_yearly_growth(view.at(spark, path).facts)
    )


def paid_year_to_date(spark: SparkSession, path: str) -> DataFrame:
    """Return calendar and fiscal year-to-date payer payments by provider."""
    claims = get_current_claims(read_table(spark, path, "payer_claims"))
    return cast_to_report_types(trends.compute_year_to_date(claims))


def monthly_paid_growth(spark: SparkSession, path: str) -> DataFrame:
    """Return payer payments by service month, with month-over-month growth."""
    claims = get_current_claims(read_table(spark, path, "payer_claims"))
    return cast_to_report_types(trends.compute_monthly_growth(claims))


def daily_paid_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Return payer claim counts and payments for every date, to slice by week or fiscal period."""
    star = Star.at(spark, path)
    claims = get_current_claims(star.tables.read("payer_claims"))
    return cast_to_report_types(
        trends.aggregate_by_calendar_day(claims, star.model("dim_date"))
    )


def secured_region_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the totals visible to each user under the region role."""
    star = Star.at(spark, path)
    return cast_to_report_types(
        security.aggregate_totals_by_user(star, security.build_region_role(star.tables))
    )


def secured_entity_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the totals visible to each user under the entity type role."""
    star = Star.at(spark, path)
    return cast_to_report_types(
        security.aggregate_totals_by_user(star, security.build_entity_role(star.tables))
    )


def secured_fact_rows(
    spark: SparkSession, path: str, user: str = DEFAULT_USER
) -> DataFrame:
    """Return the fact rows visible to `user` when both roles apply."""
    star = Star.at(spark, path)
    facts = security.get_visible_facts(
        star, user, security.build_all_roles(star.tables)
    )
    return cast_to_report_types(
        facts.select(*GRAIN, "census_region", "entity_type", PAYMENT)
    )


def secured_provider_share(
    spark: SparkSession, path: str, user: str = DEFAULT_USER
) -> DataFrame:
    """Return shares of the visible and national payment for each provider visible to `user`."""
    star = Star.at(spark, path)
    shares = security.compute_visible_shares(
        star, user, security.build_all_roles(star.tables)
    )
    return cast_to_report_types(shares)


def approx_provider_counts(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return approximate billing provider counts by procedure and year, with rolled-up totals."""
    return estimates.estimate_provider_counts(view.at(spark, path).model("stg_claims"))


def approx_fact_medians(
    spark: SparkSession, path: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return approximate medians of services and cost by specialty and year."""
    return estimates.estimate_medians(view.at(spark, path))
