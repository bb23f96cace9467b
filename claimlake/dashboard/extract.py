"""The denormalized extract that the dashboard imports daily."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlake.dashboard.measures import (
    BENEFICIARIES,
    CODE,
    NPI,
    PAYMENT,
    SERVICES,
    join_provider_attributes,
)
from claimlake.functions.calendar import year_start
from claimlake.operators.joins import lookup_join
from claimlake.operators.shaping import cast_to_report_types
from claimlake.plans.fact import claim_key
from claimlake.plans.star import Star
from claimlake.sources.layout import Definition
from claimlake.sources.stored import StoredTable

EXTRACT_TABLE = "dashboard_extract"

_PROVIDER_COLUMNS = ["provider_name", "specialty", "entity_type"]
_PROCEDURE_COLUMNS = ["hcpcs_description", "hcpcs_category"]


def flatten_star(star: Star, year: int | None = None) -> DataFrame:
    """Return one row per fact with its dimension attributes, which are null for unmatched keys."""
    facts_df = (
        star.facts if year is None else star.facts.filter(col("data_year") == year)
    )
    dates_df = star.model("dim_date").selectExpr("date_day AS date_key", "fiscal_year")
    joined_df = join_provider_attributes(
        facts_df, star, "state_abbr", "census_region", *_PROVIDER_COLUMNS
    )
    joined_df = lookup_join(
        joined_df, star.procedures.select(CODE, *_PROCEDURE_COLUMNS), [CODE]
    )
    joined_df = lookup_join(
        joined_df.withColumn("date_key", year_start(col("data_year"))),
        dates_df,
        ["date_key"],
    )
    keys = [
        claim_key(),
        NPI,
        CODE,
        "state_abbr",
        "data_year",
        "date_key",
        "fiscal_year",
    ]
    attributes = [*_PROVIDER_COLUMNS, *_PROCEDURE_COLUMNS, "census_region"]
    return cast_to_report_types(
        joined_df.select(*keys, *attributes, SERVICES, BENEFICIARIES, PAYMENT)
    )


def refresh_extract(
    star: Star, extract_table: StoredTable, year: int | None = None
) -> int:
    """Overwrite the extract table with all years, or only `year`, and return its row count."""
    extract_df = flatten_star(star, year)
    definition = Definition(
        extract_df.schema, "Every fact with its dimensions' attributes", "data_year"
    )
    return extract_table.replace(extract_df, definition).row_count
