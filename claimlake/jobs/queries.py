"""Jobs exposed as named queries. Each runs on its own scratch tables and returns the result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import REPORT_TIME
from claimlake.history.log import ClaimHistory
from claimlake.ingest.raw_tables import import_raw_tables
from claimlake.ingest.release import Release
from claimlake.ingest.reload import reload_year
from claimlake.jobs.build import build_marts, build_models, count_published_rows
from claimlake.jobs.daily import DailyRun
from claimlake.jobs.dimension_updates import extend_calendar, publish_provider_history
from claimlake.jobs.fact_updates import rebuild_and_swap, refresh_fact
from claimlake.jobs.quarantine import publish_with_quarantine
from claimlake.operators.lineage import checkpoint
from claimlake.operators.shaping import create_literal_df, cast_to_report_types
from claimlake.plans.dimensions import CalendarSpan
from claimlake.plans.star import FACT, MART_MODELS, Star
from claimlake.session import map_concurrently
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import open_tables, read_table
from claimlake.sources.warehouse import MARTS, create_scratch_warehouse, trial_warehouse
from claimlake.streaming.live_fact import start_fact_refresh_stream


def star_schema_build(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the three staging views and five marts, and return their row counts."""
    with trial_warehouse(spark) as warehouse:
        models = build_models(warehouse, Star.at(spark, path, now))
        return checkpoint(count_published_rows(warehouse, models))


def daily_warehouse_run(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Run the six-step daily pipeline once per release year, each in an empty warehouse."""
    records_df = read_table(spark, path, "release_records")
    release = Release.of(records_df)

    def run_year(year: int) -> list[tuple]:
        with trial_warehouse(spark) as warehouse:
            daily_run = DailyRun(
                warehouse, lambda: release.of_year(year), now, retry_seconds=0
            )
            return [(year, *step) for step in daily_run.run()]

    years = sorted(
        year for (year,) in records_df.select("data_year").distinct().collect()
    )
    return create_literal_df(
        spark,
        [step for steps in map_concurrently(spark, run_year, years) for step in steps],
        "data_year int, step_no int, step_name string, status string, observed bigint",
    )


def fct_claims_incremental_refresh(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Build the fact table from raw claims, refresh it from the change log, and return it."""
    star = Star.at(spark, path, now)
    fact_df = star.whole().model(FACT)
    fact_table = StoredTable.scratch(spark, FACT)
    fact_table.replace(fact_df, MART_MODELS[FACT].definition(fact_df), rebalance=False)
    refresh_fact(fact_table, ClaimHistory.read(spark, path), star, now)
    return cast_to_report_types(fact_table.read())


def mart_blue_green_swap(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild the fact table with the change log applied, test it, and swap it in if it passes."""
    star = Star.at(spark, path, now)
    with trial_warehouse(spark) as warehouse:
        build_marts(warehouse, star)
        outcome = rebuild_and_swap(warehouse, ClaimHistory.read(spark, path), star, now)
    return create_literal_df(
        spark,
        [outcome],
        "model string, live_rows_before bigint, candidate_rows bigint, failed_tests int,"
        " warned_tests int, swapped boolean, live_rows_after bigint",
    )


def release_to_fact_stream(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Reload and stream each release year into the live fact table, then return the table."""
    star = Star.at(spark, path, now)
    release = Release.of(star.tables.read("release_records"))
    warehouse = create_scratch_warehouse(spark)
    import_raw_tables(warehouse, star.tables, ["raw_claims", "raw_providers"])
    fact_df = MART_MODELS[FACT].derive(star.whole())
    warehouse.table(MARTS, FACT).replace(
        fact_df, MART_MODELS[FACT].definition(fact_df), rebalance=False
    )
    for year in release.years():
        reload_year(warehouse, release, year, now)
        start_fact_refresh_stream(warehouse).awaitTermination()
    return cast_to_report_types(warehouse.read(FACT))


def quarantine_and_publish(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Quarantine invalid raw rows, and publish models built from the valid rows if tests pass."""
    with trial_warehouse(spark) as warehouse:
        return publish_with_quarantine(warehouse, Star.at(spark, path, now))


def calendar_extension(
    spark: SparkSession,
    path: str,
    first_day: date = CalendarSpan.first,
    last_day: date = CalendarSpan.last,
) -> DataFrame:
    """Return the date dimension, extended by whole years to cover every loaded release year."""
    star = Star(
        open_tables(spark, path), calendar_span=CalendarSpan(first_day, last_day)
    )
    return extend_calendar(create_scratch_warehouse(spark), star)


def provider_history(spark: SparkSession, path: str) -> DataFrame:
    """Return every version of each provider's name, specialty and location with effective years."""
    return publish_provider_history(
        create_scratch_warehouse(spark), Star.at(spark, path)
    )
