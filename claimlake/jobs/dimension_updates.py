"""Extend the date dimension to cover the loaded years, and publish the provider history table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlake.errors import GateFailed
from claimlake.plans.dimensions import build_date_dimension
from claimlake.plans.star import CALENDAR, MART_MODELS, PROVIDER_HISTORY, Star
from claimlake.sources.stored import Snapshot
from claimlake.sources.warehouse import MARTS, Warehouse

# Release years outside this range are treated as typos and must not extend the date dimension.
PLAUSIBLE_YEARS = (1900, 2100)

PROVIDER_HISTORY_TABLE = "dim_provider_history"


def extend_calendar(warehouse: Warehouse, star: Star) -> DataFrame:
    """Extend the date dimension by whole years to cover all claims, then publish and return it.

    The new date range is committed with the rows, so later builds and tests use the same range.
    """
    claims_df = star.model("stg_claims").filter(
        col("data_year").between(*PLAUSIBLE_YEARS)
    )
    span = star.span.covering(
        year for (year,) in claims_df.select("data_year").distinct().collect()
    )
    table = warehouse.table(MARTS, CALENDAR)
    dates_df = build_date_dimension(star.spark, span)
    base_version = table.latest()
    staged = table.stage(dates_df, MART_MODELS[CALENDAR].definition(dates_df))
    in_span_df = table.read(staged).filter(
        col("date_day").between(span.first, span.last)
    )
    day_count = in_span_df.select("date_day").distinct().count()
    if error_count := (span.days - day_count) + (staged.row_count - day_count):
        raise GateFailed(
            f"The new calendar has {error_count} missing or surplus days", error_count
        )
    table.publish(
        Snapshot(staged.definition, staged.folders, span.as_marks()),
        "extend",
        base_version,
    )
    return table.read()


def publish_provider_history(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite and return the provider history table, which has one row per provider version."""
    table = warehouse.table(MARTS, PROVIDER_HISTORY_TABLE)
    history_df = PROVIDER_HISTORY.derive(star)
    return table.read(
        table.replace(history_df, PROVIDER_HISTORY.definition(history_df))
    )
