"""Named queries for data quality checks and reports. Results are returned even if checks fail."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimlake.defaults import RELEASE_YEAR, REPORT_DATE
from claimlake.operators.shaping import cast_to_report_types
from claimlake.plans.staging import VIEWS
from claimlake.plans.star import FACT, MART_MODELS, Star
from claimlake.quality import findings
from claimlake.quality.expectations import check_claims, find_failing_claims
from claimlake.quality.gates import MART_MIN_ROWS, check_mart_row_counts
from claimlake.quality.testing import (
    find_failing_values,
    run_model_tests,
    summarise_tests,
)
from claimlake.quality.validation import RESULTS_TABLE, validate_claims
from claimlake.schemas import RAW_TABLES
from claimlake.sources.stored import StoredTable
from claimlake.sources.tables import open_tables, preview, read_table

SAMPLE_ROWS = 100_000


def raw_claims_suite(spark: SparkSession, path: str) -> DataFrame:
    """Evaluate the seven expectations against all raw claims."""
    return check_claims(read_table(spark, path, "raw_claims"))


def raw_claims_checkpoint(
    spark: SparkSession,
    path: str,
    year: int = RELEASE_YEAR,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Validate one year and store results by run date, with up to five failing rows per check."""
    results_table = StoredTable.scratch(spark, RESULTS_TABLE)
    report = validate_claims(
        read_table(spark, path, "raw_claims"), results_table, run_date, year
    )
    return report.withColumn("sample_no", col("sample_no").cast("int")).drop("run_id")


def raw_claims_failing_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per raw claim and failed expectation."""
    failures = find_failing_claims(read_table(spark, path, "raw_claims"))
    keys = ["rndrng_npi", "hcpcs_cd", "data_year", "place_of_srvc"]
    return cast_to_report_types(
        failures.select("check_name", *keys, "tot_srvcs", "avg_mdcr_pymt_amt")
    )


def raw_claims_sample(
    spark: SparkSession, path: str, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return up to `size` arbitrary raw claim rows as a preview."""
    return cast_to_report_types(preview(read_table(spark, path, "raw_claims"), size))


def raw_repeated_keys(spark: SparkSession, path: str) -> DataFrame:
    """Return duplicates of the raw tables' primary keys, which are declared but not enforced."""
    tables = open_tables(spark, path)
    return findings.find_duplicate_keys(
        {name: tables.read(name) for name in RAW_TABLES}
    )


def raw_year_profile(spark: SparkSession, path: str) -> DataFrame:
    """Return raw table row counts, the latest load date and payment in millions by year."""
    read = open_tables(spark, path).read
    return cast_to_report_types(
        findings.profile_by_year(
            read("raw_claims"), read("raw_providers"), read("raw_procedures")
        )
    )


def staging_tests(spark: SparkSession, path: str) -> DataFrame:
    """Run the data tests for the three staging views."""
    return run_model_tests(Star.at(spark, path), VIEWS)


def dimension_tests(spark: SparkSession, path: str) -> DataFrame:
    """Run the data tests for the four dimensions."""
    return run_model_tests(
        Star.at(spark, path), [name for name in MART_MODELS if name != FACT]
    )


def fact_tests(spark: SparkSession, path: str) -> DataFrame:
    """Run the data tests for the payment fact table, including referential integrity tests."""
    return run_model_tests(Star.at(spark, path), [FACT])


def model_test_run(spark: SparkSession, path: str) -> DataFrame:
    """Run all data tests and return passed, warned and failed counts per model."""
    return summarise_tests(run_model_tests(Star.at(spark, path)))


def model_test_failures(spark: SparkSession, path: str) -> DataFrame:
    """Return each data test's failing values and their row counts, for debugging failures."""
    return find_failing_values(Star.at(spark, path))


def mart_min_rows_gate(
    spark: SparkSession, path: str, min_rows: Mapping[str, int] = MART_MIN_ROWS
) -> DataFrame:
    """Check whether each mart meets its minimum row count."""
    return check_mart_row_counts(Star.at(spark, path), min_rows)


def fact_orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    """Return the fact table's orphaned provider, procedure and state keys with total payment."""
    return cast_to_report_types(findings.find_orphaned_fact_keys(Star.at(spark, path)))


def fact_negative_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Return fact rows with a negative charge or payment, naming the first failing column."""
    candidates = findings.find_facts_with_negative_input(Star.at(spark, path))
    return cast_to_report_types(findings.find_negative_amounts(candidates))


def unlisted_specialties(spark: SparkSession, path: str) -> DataFrame:
    """Count providers for each current specialty that is not in the accepted list."""
    return findings.find_unlisted_specialties(Star.at(spark, path).providers)


def date_gap_check(spark: SparkSession, path: str) -> DataFrame:
    """Return gaps in the date dimension and in the payer feed's load and service dates."""
    star = Star.at(spark, path)
    return findings.find_feed_and_calendar_gaps(
        star.tables.read("payer_claims"), star.model("dim_date")
    )
